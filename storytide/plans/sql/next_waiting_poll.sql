SELECT poll_id, polled_at AS t FROM bronze
WHERE polled_at > (SELECT coalesce(max(polled_at), '-infinity') FROM story_snapshots)
ORDER BY polled_at, poll_id LIMIT 1
