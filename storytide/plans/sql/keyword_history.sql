-- uses: snapshots_as_of, poll_numbers, silver_comments
WITH texts AS (
    (SELECT as_of, t, title AS text, submitted_at FROM snapshots_as_of
    QUALIFY row_number() OVER (
        PARTITION BY as_of, story_id ORDER BY polled_at DESC, poll_id DESC) = 1)
    UNION ALL
    SELECT poll.poll_id, t, text, submitted_at
    FROM poll_numbers AS poll JOIN silver_comments
        ON submitted_at >= t - INTERVAL 168 HOURS AND first_polled_at <= t AND stored_from <= number
), pieces AS (
    SELECT text, regexp_replace(
        lower(unnest(regexp_split_to_array(text, '[\t-\r ]+'))), '[^a-z0-9]', '', 'g') AS keyword
    FROM (SELECT DISTINCT text FROM texts)
), keywords AS (
    SELECT * FROM pieces ANTI JOIN stopwords ON word = keyword WHERE length(keyword) >= 3
)
SELECT keyword, as_of AS poll_id,
    count_if(submitted_at >= t - INTERVAL 24 HOURS)::INT AS recent_count,
    count(*)::INT - recent_count AS baseline_count,
    (7 * recent_count - baseline_count) / 168 AS spike_score, t AS computed_at
FROM texts JOIN keywords USING (text)
GROUP BY keyword, as_of, t HAVING recent_count > 0
