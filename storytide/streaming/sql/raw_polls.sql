SELECT poll_id, min(polled_at) AS t FROM bronze GROUP BY poll_id
