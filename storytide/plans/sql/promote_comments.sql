-- uses: checked_rows
SELECT entity_id AS comment_id, parent AS story_id, author, text, submitted_at,
    polled_at AS first_polled_at
FROM checked_rows
WHERE entity_type = 'comment' AND reasons = ''
    AND entity_id NOT IN (SELECT comment_id FROM story_comments)
QUALIFY row_number() OVER (PARTITION BY entity_id ORDER BY polled_at, bronze_id) = 1
