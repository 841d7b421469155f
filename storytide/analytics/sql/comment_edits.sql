-- uses: checked_rows
WITH marked AS (
    SELECT *, row_number() OVER fetches AS place,
        place > 1 AND text IS DISTINCT FROM lag(text) OVER fetches AS is_change
    FROM checked_rows WHERE entity_type = 'comment' AND reasons = ''
    WINDOW fetches AS (PARTITION BY entity_id ORDER BY polled_at, bronze_id)
)
SELECT entity_id AS comment_id, count(*) FILTER (is_change) AS changes,
    min(polled_at) FILTER (is_change) AS first_changed_at, first(text ORDER BY place) AS first_text,
    last(text ORDER BY place) AS last_text, last(deleted ORDER BY place) AS is_deleted
FROM marked GROUP BY entity_id HAVING changes > 0
