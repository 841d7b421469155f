-- uses: raw_rows
WITH entries AS (
    SELECT bronze_id, unnest(json_keys(raw_json)) AS name, unnest(raw_json -> '$.*') AS value,
        generate_subscripts(json_keys(raw_json), 1) AS place
    FROM raw_rows
), fields AS (
    SELECT bronze_id, name, arg_max(value, place) AS last_value, last_value ->> '$' AS text,
        CASE WHEN text SIMILAR TO '[+-]?[0-9]+' THEN try_cast(text AS BIGINT) END AS number
    FROM entries GROUP BY bronze_id, name
), items AS (
    SELECT bronze_id, map(list(name), list(text)) AS texts, map(list(name), list(number)) AS numbers,
        bool_or(name = 'deleted' AND last_value::VARCHAR = 'true') AS is_deleted
    FROM fields GROUP BY bronze_id
)
SELECT raw_rows.*, texts['title'] AS title, texts['url'] AS url, texts['by'] AS author,
    texts['text'] AS text, numbers['parent'] AS parent, coalesce(is_deleted, false) AS deleted,
    if(texts['score'] IS NULL, 0, try_cast(numbers['score'] AS INT)) AS score,
    if(texts['descendants'] IS NULL, 0, try_cast(numbers['descendants'] AS INT)) AS comment_count,
    CASE WHEN numbers['time'] BETWEEN -62135596800 AND 253402300799
        THEN make_timestamptz(numbers['time'] * 1000000) END AS submitted_at,
    concat_ws(',',
        CASE WHEN entity_type = 'story' AND comment_count IS NULL THEN 'descendants' END,
        CASE WHEN entity_type = 'story' AND source_listing IS NULL THEN 'listing' END,
        CASE WHEN entity_type = 'comment' AND parent IS NULL THEN 'parent' END,
        CASE WHEN entity_type = 'story' AND score IS NULL THEN 'score' END,
        CASE WHEN submitted_at IS NULL THEN 'time' END,
        CASE WHEN entity_type = 'story' AND title IS NULL THEN 'title' END) AS reasons
FROM raw_rows LEFT JOIN items USING (bronze_id)
