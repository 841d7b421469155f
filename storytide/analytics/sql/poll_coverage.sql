WITH counted AS (
    SELECT poll_id, polled_at,
        (epoch_us(polled_at) - epoch_us(lag(polled_at) OVER (ORDER BY polled_at, poll_id))) / 1e6
            AS gap_seconds,
        (SELECT count(DISTINCT response_id) FROM listing_responses WHERE poll_id = polls.poll_id)
            AS listing_count,
        (SELECT count(*) FROM bronze WHERE poll_id = polls.poll_id) AS bronze_rows,
        (SELECT count(*) FROM story_snapshots WHERE poll_id = polls.poll_id) AS snapshot_rows,
        (SELECT count(*) FROM story_comments WHERE first_polled_at = polls.polled_at)
            AS new_comments
    FROM polls
)
SELECT *, CASE
    WHEN snapshot_rows > 0 THEN 'silver'
    WHEN bronze_rows > 0 THEN 'bronze'
    WHEN listing_count > 0 THEN 'landed'
    ELSE 'lost'
END AS stage
FROM counted
