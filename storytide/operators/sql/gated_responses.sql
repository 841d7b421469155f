-- Both kinds of response, each once, with the reason why it is bad if it is.
-- DuckDB's parser accepts trailing commas, NaN and Infinity, so those are ruled out separately.
WITH responses AS (
    SELECT DISTINCT 'listing' AS source, * FROM listing_responses
    UNION ALL BY NAME
    SELECT DISTINCT 'item' AS source, * FROM item_responses
)
SELECT *, CASE
    WHEN status IS NULL THEN 'timeout'
    WHEN status NOT BETWEEN 200 AND 299 THEN 'status'
    WHEN coalesce(body, '') = '' THEN 'empty'
    WHEN NOT json_valid(body) THEN 'json'
    WHEN regexp_matches(regexp_replace(body, '"([^"\\]|\\.)*"', '0', 'g'), '(?i),\s*[\]}]|nan|inf')
        THEN 'json'
END AS reason
FROM responses
