-- uses: poll_numbers, keyword_history
WITH surging AS (
    SELECT *, number - row_number() OVER (PARTITION BY keyword ORDER BY number) AS surge
    FROM keyword_history JOIN poll_numbers USING (poll_id)
    WHERE 7 * recent_count > 3 * baseline_count
)
SELECT keyword, min(t) AS started_at, max(t) AS last_at, count(*) AS polls,
    max(spike_score) AS peak_score, first(t ORDER BY spike_score DESC, t) AS peak_at,
    max(recent_count)::BIGINT AS peak_count,
    max(number) = (SELECT count(*) FROM poll_numbers) AS is_ongoing,
    min(t) < (SELECT min(t) FROM poll_numbers) + INTERVAL 168 HOURS AS short_baseline
FROM surging GROUP BY keyword, surge
