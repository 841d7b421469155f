-- uses: checked_rows
SELECT entity_id AS comment_id, min(polled_at) FILTER (deleted) AS deleted_at,
    count(coalesce(author, text)) AS raw_rows_erased,
    entity_id IN (
        SELECT stored.comment_id FROM story_comments AS stored
        WHERE coalesce(stored.author, stored.text) IS NOT NULL
    ) AS stored_erased
FROM checked_rows WHERE entity_type = 'comment'
GROUP BY entity_id HAVING bool_or(deleted)
