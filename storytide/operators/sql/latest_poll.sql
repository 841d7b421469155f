-- The last poll that reached silver, and its time.
SELECT poll_id, polled_at AS t FROM story_snapshots ORDER BY polled_at DESC, poll_id DESC LIMIT 1
