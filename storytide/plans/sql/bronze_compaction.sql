WITH marked AS (
    SELECT *, raw_json IS DISTINCT FROM lag(raw_json) OVER fetches AS is_new FROM bronze
    WINDOW fetches AS (PARTITION BY entity_type, entity_id ORDER BY polled_at, bronze_id)
), numbered AS (
    SELECT *, sum(is_new::INT) OVER (
        PARTITION BY entity_type, entity_id ORDER BY polled_at, bronze_id)::INT AS version
    FROM marked
)
SELECT entity_type, entity_id, version, raw_json, min(polled_at) AS first_polled_at,
    max(polled_at) AS last_polled_at, count(*) AS fetches
FROM numbered GROUP BY ALL
