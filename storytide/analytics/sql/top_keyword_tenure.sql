-- uses: poll_numbers, keyword_history
WITH leaders AS (
    SELECT keyword, t, number,
        row_number() OVER (PARTITION BY poll_id ORDER BY spike_score DESC, keyword)::INT AS rank
    FROM keyword_history JOIN poll_numbers USING (poll_id) QUALIFY rank <= 5
), streaks AS (
    SELECT *, number - row_number() OVER (PARTITION BY keyword ORDER BY number) AS streak
    FROM leaders
), measured AS (
    SELECT *, count(*) OVER (PARTITION BY keyword, streak) AS polls_in_a_row FROM streaks
)
SELECT keyword, count(*) AS polls_in_top, min(rank) AS best_rank, min(t) AS first_at,
    max(t) AS last_at, max(polls_in_a_row) AS longest_streak
FROM measured GROUP BY keyword
