-- Every request of every crawl, numbered in the order in which it is made.
-- uses: first_listings, decoded_items
WITH answers AS (
    SELECT * FROM decoded_items
    QUALIFY row_number() OVER (PARTITION BY poll_id, item_id ORDER BY response_id) = 1
), wanted AS (
    SELECT DISTINCT poll_id, feed_id, unnest(['top', 'new', 'ask', 'show']) AS listing,
        unnest([1, 2, 3, 4]) AS turn
    FROM first_listings
), listings AS (
    SELECT wanted.*, polled_at, status, story_ids[1:3] AS ids,
        if(polled_at IS NULL, 'missing', reason) AS failure
    FROM wanted LEFT JOIN first_listings USING (poll_id, feed_id, listing)
), story_requests AS (
    SELECT * EXCLUDE (status, ids, failure), unnest(ids) AS item_id,
        generate_subscripts(ids, 1) - 1 AS rank
    FROM listings
), stories AS (
    SELECT request.*, 0 AS kid_position, status, body, CASE
        WHEN response_id IS NULL THEN 'missing'
        WHEN item IS NULL THEN coalesce(reason, 'decode')
    END AS failure, (item['kids'] ->> '$[*]')::BIGINT[] AS ids
    FROM story_requests AS request LEFT JOIN answers USING (poll_id, item_id)
), comment_requests AS (
    SELECT poll_id, feed_id, listing, turn, polled_at, rank, unnest(ids) AS item_id,
        generate_subscripts(ids, 1) AS kid_position
    FROM stories
), comments AS (
    SELECT request.*, status, body, if(response_id IS NULL, 'missing', reason) AS failure
    FROM comment_requests AS request LEFT JOIN answers USING (poll_id, item_id)
)
SELECT *, item_id IS NOT NULL AND coalesce(failure, 'decode') = 'decode' AS is_written,
    row_number() OVER (
        PARTITION BY poll_id, feed_id ORDER BY turn, rank NULLS FIRST, kid_position) AS step
FROM (FROM listings UNION ALL BY NAME FROM stories UNION ALL BY NAME FROM comments)
