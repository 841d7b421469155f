-- uses: trend_uses
SELECT a.keyword || ' ' || b.keyword AS phrase, count(*) FILTER (a.is_recent) AS recent_count,
    count(*) - recent_count AS baseline_count,
    (7 * recent_count - baseline_count) / 168 AS spike_score
FROM trend_uses AS a JOIN trend_uses AS b
    ON a.source = b.source AND a.item_id = b.item_id AND a.place + 1 = b.place
GROUP BY phrase HAVING recent_count > 0
