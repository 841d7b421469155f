-- uses: latest_linked_stories
WITH pieces AS (
    SELECT domain, regexp_replace(
        lower(unnest(regexp_split_to_array(title, '[\t-\r ]+'))), '[^a-z0-9]', '', 'g') AS keyword
    FROM latest_linked_stories
), weighted AS (
    SELECT domain, keyword, count(*) AS occurrences, count(*) * ln(
        (SELECT count(DISTINCT domain) FROM latest_linked_stories)
        / count(*) OVER (PARTITION BY keyword)) AS weight
    FROM pieces ANTI JOIN stopwords ON word = keyword
    WHERE length(keyword) >= 3 GROUP BY domain, keyword
)
SELECT domain, row_number() OVER (
        PARTITION BY domain ORDER BY weight::DECIMAL(28, 9) DESC, keyword)::INT AS rank,
    keyword, occurrences, weight
FROM weighted QUALIFY rank <= 5
