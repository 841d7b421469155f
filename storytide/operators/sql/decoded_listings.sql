-- uses: gated_responses
WITH parsed AS (
    SELECT *, CASE
        WHEN reason IS NULL AND regexp_full_match(body, '\s*\[[-0-9,\s]*\]\s*')
        THEN [try_cast(id AS BIGINT) FOR id IN regexp_extract_all(body, '-?[0-9]+')]
    END AS ids
    FROM gated_responses WHERE source = 'listing'
)
SELECT response_id, poll_id, polled_at, feed_id, lower(listing) AS listing, status,
    CASE WHEN list_count(ids) = len(ids) THEN ids END AS story_ids,
    coalesce(reason, CASE WHEN story_ids IS NULL THEN 'decode' END) AS reason
FROM parsed
