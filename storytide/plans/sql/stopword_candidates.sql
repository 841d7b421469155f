-- uses: trend_uses
WITH dated AS (
    SELECT keyword, ceil((epoch_us(t) - epoch_us(submitted_at)) / 86400e6) AS day
    FROM trend_uses WHERE day BETWEEN 1 AND 7
), shares AS (
    SELECT keyword, count(*) AS uses, uses / sum(uses) OVER (PARTITION BY day) AS share
    FROM dated GROUP BY keyword, day
)
SELECT keyword AS word, sum(uses)::BIGINT AS uses, min(share) AS lowest_share,
    max(share) AS highest_share
FROM shares GROUP BY keyword
HAVING count(*) = 7 AND lowest_share >= 0.001 AND highest_share <= 1.5 * lowest_share
