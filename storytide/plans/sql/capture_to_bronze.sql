-- uses: crawl_requests
SELECT poll_id, feed_id, row_number() OVER (PARTITION BY poll_id, feed_id ORDER BY step) AS seq,
    if(kid_position = 0, 'story', 'comment') AS entity_type, item_id AS entity_id,
    if(kid_position = 0, listing, NULL) AS source_listing, polled_at, body AS raw_json
FROM crawl_requests WHERE is_written
