SELECT * FROM story_snapshots
WHERE domain IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY story_id ORDER BY polled_at DESC, poll_id DESC) = 1
