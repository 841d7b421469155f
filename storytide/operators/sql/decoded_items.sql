-- Every item response, with a map from field name to value if its body fits the item schema.
-- uses: gated_responses
WITH entries AS (
    SELECT response_id, unnest(json_keys(body)) AS name, unnest(body -> '$.*') AS value,
        generate_subscripts(json_keys(body), 1) AS place
    FROM gated_responses WHERE source = 'item' AND reason IS NULL
), fields AS (
    SELECT response_id, name, arg_max(value, place) AS value FROM entries GROUP BY ALL
), judged AS (
    SELECT *, value ->> '$' AS text, CASE
        WHEN name IN ('type', 'by', 'text', 'url', 'title') THEN json_type(value) = 'VARCHAR'
        WHEN name IN ('dead', 'deleted') THEN json_type(value) = 'BOOLEAN'
        WHEN name IN ('id', 'time', 'parent')
            THEN text SIMILAR TO '[+-]?[0-9]+' AND try_cast(text AS BIGINT) IS NOT NULL
        WHEN name IN ('score', 'descendants')
            THEN text SIMILAR TO '[+-]?[0-9]+' AND try_cast(text AS INT) IS NOT NULL
        WHEN name = 'kids' THEN json_type(value) = 'ARRAY' AND len(value ->> '$[*]') = list_count(
            [try_cast(id AS BIGINT) FOR id IN (value ->> '$[*]') IF id SIMILAR TO '[+-]?[0-9]+'])
        ELSE true
    END AS fits
    FROM fields WHERE json_type(value) <> 'NULL'
), items AS (
    SELECT response_id, map(list(name), list(text)) AS item FROM judged
    GROUP BY response_id HAVING bool_and(fits) AND bool_or(name = 'id')
)
SELECT * FROM gated_responses LEFT JOIN items USING (response_id) WHERE source = 'item'
