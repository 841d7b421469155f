SELECT story_id, poll_id, polled_at, score::BIGINT - lag(score) OVER series AS points_gained,
    comment_count::BIGINT - lag(comment_count) OVER series AS comments_gained,
    points_gained * 36e8 / nullif(epoch_us(polled_at) - epoch_us(lag(polled_at) OVER series), 0)
        AS points_per_hour,
    score::BIGINT - (
        SELECT first(score ORDER BY polled_at, poll_id) FROM story_snapshots
        WHERE story_id = own.story_id AND polled_at >= own.polled_at - INTERVAL 3 HOURS
    ) AS points_3h
FROM story_snapshots AS own WINDOW series AS (PARTITION BY story_id ORDER BY polled_at, poll_id)
