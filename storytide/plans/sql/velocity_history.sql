-- uses: snapshots_as_of
WITH gains AS (
    SELECT story_id, as_of, t,
        arg_max(score, (polled_at, poll_id))::BIGINT - arg_min(score, (polled_at, poll_id))
            AS points,
        arg_max(comment_count, (polled_at, poll_id))::BIGINT
            - arg_min(comment_count, (polled_at, poll_id)) AS comments,
        greatest(epoch_us(max(polled_at)) - epoch_us(min(submitted_at)), 36e6) / 36e8 AS age
    FROM snapshots_as_of WHERE polled_at >= t - INTERVAL 24 HOURS
    GROUP BY story_id, as_of, t HAVING count(*) > 1
)
SELECT story_id, as_of AS poll_id, points / age AS points_per_hour,
    comments / age AS comments_per_hour, t AS computed_at
FROM gains
