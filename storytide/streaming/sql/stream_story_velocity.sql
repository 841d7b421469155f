WITH last_day AS (
    SELECT * FROM story_snapshots
    QUALIFY polled_at >= max(polled_at) OVER (PARTITION BY story_id) - INTERVAL 24 HOURS
), gains AS (
    SELECT story_id, max(polled_at) AS last_polled_at, count(*) AS snapshots,
        arg_max(score, (polled_at, poll_id))::BIGINT - arg_min(score, (polled_at, poll_id))
            AS points,
        arg_max(comment_count, (polled_at, poll_id))::BIGINT
            - arg_min(comment_count, (polled_at, poll_id)) AS comments,
        greatest(epoch_us(max(polled_at)) - epoch_us(min(submitted_at)), 36e6) / 36e8 AS age
    FROM last_day GROUP BY story_id HAVING count(*) > 1
)
SELECT story_id, last_polled_at, snapshots, points / age AS points_per_hour,
    comments / age AS comments_per_hour
FROM gains
