-- uses: trending_keywords, trend_uses, promote_comments, latest_poll
WITH late_pieces AS (
    SELECT poll_id, submitted_at >= t - INTERVAL 24 HOURS AS is_recent, regexp_replace(
        lower(unnest(regexp_split_to_array(text, '[\t-\r ]+'))), '[^a-z0-9]', '', 'g') AS keyword
    FROM promote_comments JOIN latest_poll ON submitted_at BETWEEN t - INTERVAL 168 HOURS AND t
), all_uses AS (
    SELECT poll_id, is_recent, keyword FROM trend_uses
    UNION ALL
    SELECT * FROM late_pieces ANTI JOIN stopwords ON word = keyword WHERE length(keyword) >= 3
)
SELECT * EXCLUDE (computed_at), 1 AS added_by_run FROM trending_keywords
UNION ALL
SELECT keyword, poll_id, count_if(is_recent)::INT AS r, count_if(NOT is_recent)::INT AS b,
    (7 * r - b) / 168, 2
FROM all_uses ANTI JOIN trending_keywords USING (keyword)
GROUP BY keyword, poll_id HAVING bool_or(is_recent)
