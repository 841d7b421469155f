-- uses: crawl_requests, decoded_listings, decoded_items
WITH failures AS (
    SELECT poll_id, if(item_id IS NULL, feed_id, NULL) AS feed_id,
        coalesce('/item/' || item_id || '.json', '/' || listing || 'stories.json') AS path,
        failure AS reason, status, count(DISTINCT crawl_requests.feed_id) AS crawls_waiting
    FROM crawl_requests WHERE failure IS NOT NULL GROUP BY ALL
), good AS (
    SELECT poll_id, feed_id, '/' || listing || 'stories.json' AS path, true AS decodes
    FROM decoded_listings WHERE reason IS NULL
    UNION ALL
    SELECT poll_id, NULL, '/item/' || item_id || '.json', item IS NOT NULL
    FROM decoded_items WHERE reason IS NULL
)
SELECT *,
    if(reason = 'status', status IN (408, 425, 429) OR status >= 500, reason <> 'decode')
        AS retryable,
    EXISTS (
        FROM good
        WHERE good.poll_id = failures.poll_id AND good.path = failures.path
            AND good.feed_id IS NOT DISTINCT FROM failures.feed_id
            AND (decodes OR failures.reason <> 'decode')
    ) AS already_recovered
FROM failures
