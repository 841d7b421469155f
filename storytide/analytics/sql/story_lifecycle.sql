SELECT story_id, count(*) AS snapshots, min(submitted_at) AS submitted_at,
    min(polled_at) AS first_polled_at, max(polled_at) AS last_polled_at,
    first(score ORDER BY polled_at, poll_id) AS first_score,
    last(score ORDER BY polled_at, poll_id) AS last_score,
    first(comment_count ORDER BY polled_at, poll_id) AS first_comments,
    last(comment_count ORDER BY polled_at, poll_id) AS last_comments,
    max(score) AS peak_score, first(polled_at ORDER BY score DESC, polled_at) AS peak_at,
    string_agg(DISTINCT story_type, ',' ORDER BY story_type) AS listings
FROM story_snapshots GROUP BY story_id
