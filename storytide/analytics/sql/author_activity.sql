-- uses: latest_stories
WITH posts AS (
    SELECT author, submitted_at, score, true AS is_story FROM latest_stories
    UNION ALL
    SELECT author, submitted_at, 0, false FROM story_comments
)
SELECT author, count(*) FILTER (is_story) AS story_count,
    count(*) FILTER (NOT is_story) AS comment_count, sum(score)::BIGINT AS points,
    count(DISTINCT submitted_at::DATE) AS active_days, max(submitted_at) AS last_active_at,
    rank() OVER (ORDER BY sum(score) DESC) AS points_rank
FROM posts WHERE author IS NOT NULL GROUP BY author
