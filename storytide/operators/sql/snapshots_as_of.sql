-- Each poll with every snapshot in its lookback.
-- uses: poll_numbers, silver_snapshots
SELECT poll.poll_id AS as_of, t, snapshot.*
FROM poll_numbers AS poll JOIN silver_snapshots AS snapshot
    ON polled_at BETWEEN t - INTERVAL 168 HOURS AND t AND stored_from <= number
