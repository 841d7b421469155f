-- uses: gated_responses
WITH responses AS (
    SELECT *, bool_or(reason IS NULL) OVER (PARTITION BY poll_id, item_id) AS is_ever_good,
        row_number() OVER (PARTITION BY poll_id, item_id ORDER BY response_id) = 1 AS is_first
    FROM gated_responses WHERE source = 'item'
)
SELECT poll_id, min(fetched_at) AS started_at,
    (epoch_us(max(fetched_at)) - epoch_us(started_at)) / 1e6 AS duration_seconds,
    count(*) FILTER (is_first) AS requests,
    count(*) FILTER (is_first AND reason = 'timeout') AS timed_out,
    count(*) FILTER (is_first AND status = 429) AS throttled,
    count(*) FILTER (is_first AND reason = 'status' AND status <> 429) AS other_errors,
    count(*) FILTER (is_first AND reason IN ('empty', 'json')) AS bad_bodies,
    count(*) FILTER (is_first AND reason IS NOT NULL AND is_ever_good) AS recovered
FROM responses GROUP BY poll_id
