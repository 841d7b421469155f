SELECT story_id, threshold, polled_at, score, title
FROM story_snapshots JOIN (VALUES (50), (100), (500)) AS levels(threshold) ON score >= threshold
QUALIFY row_number() OVER (PARTITION BY story_id, threshold ORDER BY polled_at, poll_id) = 1
