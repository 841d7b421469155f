WITH marked AS (
    SELECT *, coalesce(submitted_at - INTERVAL 30 MINUTES
        > lag(submitted_at) OVER (PARTITION BY story_id ORDER BY submitted_at), true) AS is_new
    FROM story_comments
), numbered AS (
    SELECT *, sum(is_new::INT) OVER (PARTITION BY story_id ORDER BY submitted_at) AS burst
    FROM marked
)
SELECT story_id, min(submitted_at) AS started_at, max(submitted_at) AS ended_at,
    count(*) AS comment_count, count(DISTINCT author) AS commenters
FROM numbered GROUP BY story_id, burst
