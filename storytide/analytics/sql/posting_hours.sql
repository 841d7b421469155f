-- uses: latest_stories
WITH stories AS (
    SELECT isodow(submitted_at) AS day_number, hour(submitted_at) AS hour_number, score,
        story_id IN (SELECT story_id FROM story_snapshots WHERE story_type = 'top') AS was_top
    FROM latest_stories
)
SELECT coalesce(day_number, -1)::INT AS weekday, coalesce(hour_number, -1)::INT AS hour_of_day,
    count(*) AS stories, avg(score) AS avg_score, median(score::DOUBLE) AS median_score,
    avg(was_top::INT) AS top_share
FROM stories GROUP BY CUBE (day_number, hour_number) HAVING count(*) > 0
