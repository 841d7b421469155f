-- Every row that refreshing the analysed polls adds to one of the five tables.
-- uses: added_snapshots, added_comments, keyword_history, velocity_history, domain_history
-- binds: silver_snapshots = refreshed_snapshots, silver_comments = refreshed_comments
SELECT 'story_snapshots' AS table_name, story_id::VARCHAR AS entry, poll_id,
    score::DOUBLE AS measure
FROM added_snapshots
UNION ALL SELECT 'story_comments', comment_id::VARCHAR, poll_id, NULL FROM added_comments
UNION ALL SELECT 'trending_keywords', keyword, poll_id, spike_score FROM keyword_history
UNION ALL SELECT 'story_velocity', story_id::VARCHAR, poll_id, points_per_hour FROM velocity_history
UNION ALL SELECT 'domain_stats', domain, poll_id, avg_score FROM domain_history
