-- uses: crawl_requests
WITH stops AS (
    SELECT * FROM crawl_requests WHERE failure IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY poll_id, feed_id ORDER BY step) = 1
)
SELECT poll_id, feed_id,
    count(*) FILTER (made.is_written AND made.step <= coalesce(stops.step, made.step))
        AS rows_written,
    CASE stops.failure WHEN 'timeout' THEN 'status' WHEN 'empty' THEN 'json' ELSE stops.failure END
        AS failure,
    stops.listing AS failed_listing, stops.item_id AS failed_item_id
FROM crawl_requests AS made LEFT JOIN stops USING (poll_id, feed_id)
GROUP BY ALL
