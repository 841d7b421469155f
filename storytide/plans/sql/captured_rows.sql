-- uses: capture_to_bronze
SELECT row_number() OVER (ORDER BY poll_id, feed_id, seq) AS bronze_id, * FROM capture_to_bronze
