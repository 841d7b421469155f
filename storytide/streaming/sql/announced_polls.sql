SELECT poll_id, min(polled_at) AS t FROM listing_responses
WHERE poll_id IN (SELECT poll_id FROM poll_completions) GROUP BY poll_id
