-- uses: keyword_history, velocity_history, domain_history
-- binds: analysed_polls = landed_polls, raw_rows = captured_rows
-- binds: silver_snapshots = refreshed_snapshots, silver_comments = refreshed_comments
WITH entries AS (
    SELECT poll_id, computed_at, 'keywords' AS ranking, 0 AS id, keyword AS entry,
        spike_score AS measure
    FROM keyword_history
    UNION ALL
    SELECT poll_id, computed_at, 'stories', story_id, story_id::VARCHAR, points_per_hour
    FROM velocity_history
    UNION ALL
    SELECT poll_id, computed_at, 'domains', 0, domain, story_count FROM domain_history
)
SELECT poll_id, ranking,
    row_number() OVER (PARTITION BY poll_id, ranking ORDER BY measure DESC, id, entry)::INT AS rank,
    entry, measure, computed_at
FROM entries QUALIFY rank <= 5
