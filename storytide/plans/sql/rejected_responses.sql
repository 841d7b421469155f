-- uses: gated_responses
SELECT source, response_id, poll_id, coalesce(feed_id, item_id) AS target_id, status, reason
FROM gated_responses WHERE reason IS NOT NULL
