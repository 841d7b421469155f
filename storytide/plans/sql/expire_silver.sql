-- uses: promote_story_snapshots, promote_comments
WITH timed AS (
    SELECT 'story_snapshots' AS table_name, polled_at AS instant, false AS added
    FROM story_snapshots
    UNION ALL SELECT 'story_snapshots', polled_at, true FROM promote_story_snapshots
    UNION ALL SELECT 'story_comments', submitted_at, false FROM story_comments
    UNION ALL SELECT 'story_comments', submitted_at, true FROM promote_comments
), placed AS (
    SELECT *, NOT added AND coalesce(
        instant < (SELECT max(polled_at) - INTERVAL 168 HOURS FROM story_snapshots), false
    ) AS archived
    FROM timed
)
SELECT table_name, instant::DATE AS day, count(*) FILTER (archived) AS archived_rows,
    count(*) FILTER (NOT archived) AS live_rows, count(*) FILTER (added) AS added_rows
FROM placed GROUP BY ALL
