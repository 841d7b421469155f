-- uses: decoded_listings
SELECT * EXCLUDE (response_id) FROM decoded_listings
QUALIFY row_number() OVER (PARTITION BY poll_id, feed_id, listing ORDER BY response_id) = 1
