-- uses: trend_uses
WITH counts AS (
    SELECT keyword, count(*) FILTER (is_recent) AS r, count(*) FILTER (NOT is_recent) AS b
    FROM trend_uses GROUP BY keyword
), expected AS (
    SELECT *, (r + b) * sum(r) OVER () / sum(r + b) OVER () AS fair_r,
        (r + b) * sum(b) OVER () / sum(r + b) OVER () AS fair_b
    FROM counts
), scored AS (
    SELECT keyword, r AS recent_count, b AS baseline_count, fair_r AS expected_count,
        2 * (r * ln(r / fair_r) + CASE WHEN b > 0 THEN b * ln(b / fair_b) ELSE 0 END) AS surprise
    FROM expected WHERE r > fair_r
)
SELECT row_number() OVER (ORDER BY surprise DESC, keyword)::INT AS rank, * FROM scored
QUALIFY rank <= 50
