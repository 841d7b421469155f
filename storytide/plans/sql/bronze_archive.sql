SELECT polled_at::DATE AS poll_date, poll_id, entity_type, count(*) AS row_count,
    count(DISTINCT entity_id) AS entities, sum(strlen(raw_json))::BIGINT AS json_bytes,
    min(bronze_id) AS first_bronze_id, max(bronze_id) AS last_bronze_id
FROM bronze GROUP BY ALL
