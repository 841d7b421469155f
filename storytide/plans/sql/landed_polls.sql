SELECT poll_id, min(polled_at) AS t FROM listing_responses GROUP BY poll_id
