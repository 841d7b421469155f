-- uses: trend_uses
SELECT keyword, poll_id, count_if(is_recent)::INT AS recent_count,
    count_if(NOT is_recent)::INT AS baseline_count,
    (7 * recent_count - baseline_count) / 168 AS spike_score, t AS computed_at
FROM trend_uses GROUP BY keyword, poll_id, t HAVING bool_or(is_recent)
