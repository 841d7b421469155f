WITH marked AS (
    SELECT *, story_type IS DISTINCT FROM lag(story_type) OVER series
        OR polled_at - INTERVAL 60 MINUTES > lag(polled_at) OVER series AS is_new
    FROM story_snapshots WINDOW series AS (PARTITION BY story_id ORDER BY polled_at, poll_id)
), numbered AS (
    SELECT *, sum(is_new::INT) OVER (PARTITION BY story_id ORDER BY polled_at, poll_id)::INT
        AS stint
    FROM marked
)
SELECT story_id, stint, story_type, min(polled_at) AS started_at, max(polled_at) AS ended_at,
    count(*) AS snapshots,
    last(score ORDER BY polled_at, poll_id)::BIGINT - first(score ORDER BY polled_at, poll_id)
        AS points_gained
FROM numbered GROUP BY ALL
