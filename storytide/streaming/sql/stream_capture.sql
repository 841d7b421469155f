-- uses: crawl_requests
SELECT poll_id, feed_id, listing, rank::INT AS rank, kid_position::INT AS kid_position,
    if(kid_position = 0, 'story', 'comment') AS entity_type, item_id AS entity_id, polled_at,
    body AS raw_json
FROM crawl_requests WHERE is_written
