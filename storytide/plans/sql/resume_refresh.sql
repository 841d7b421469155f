-- uses: refreshed_rows, latest_poll
-- binds: analysed_polls = latest_poll, silver_comments = unhidden_comments
WITH sizes AS (
    SELECT 'story_snapshots' AS table_name, count(*) AS rows_before FROM story_snapshots
    UNION ALL SELECT 'story_comments', count(*) FROM story_comments
    UNION ALL SELECT unnest(['trending_keywords', 'story_velocity', 'domain_stats']), 0
)
SELECT table_name, (SELECT poll_id FROM latest_poll) AS poll_id, rows_before,
    count(entry) AS rows_added, rows_before + count(entry) AS rows_after
FROM sizes LEFT JOIN refreshed_rows USING (table_name) GROUP BY table_name, rows_before
