-- The polls to compute gold rows for.
SELECT poll_id, polled_at AS t FROM polls WHERE poll_id IN (SELECT poll_id FROM story_snapshots)
