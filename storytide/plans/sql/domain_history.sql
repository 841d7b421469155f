-- uses: snapshots_as_of
WITH stories AS (
    SELECT *, submitted_at >= t - INTERVAL 24 HOURS AS is_recent
    FROM snapshots_as_of WHERE domain IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY as_of, story_id ORDER BY polled_at DESC, poll_id DESC) = 1
)
SELECT domain, as_of AS poll_id, t - INTERVAL 24 HOURS AS window_start, t AS window_end,
    count_if(is_recent)::INT AS story_count, avg(if(is_recent, score, NULL)) AS avg_score, CASE
        WHEN 70 * story_count > 11 * count_if(NOT is_recent) THEN 'rising'
        WHEN 70 * story_count < 9 * count_if(NOT is_recent) THEN 'falling'
        ELSE 'flat'
    END AS trend_direction, t AS computed_at
FROM stories GROUP BY domain, as_of, t HAVING bool_or(is_recent)
