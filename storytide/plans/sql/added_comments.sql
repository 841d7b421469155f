-- The comments that refreshing the analysed polls in turn adds.
-- uses: checked_rows, poll_numbers
SELECT entity_id AS comment_id, text, submitted_at, polled_at AS first_polled_at, poll_id,
    number AS stored_from
FROM checked_rows JOIN poll_numbers USING (poll_id)
WHERE entity_type = 'comment' AND reasons = ''
    AND entity_id NOT IN (SELECT comment_id FROM story_comments)
QUALIFY row_number() OVER (PARTITION BY entity_id ORDER BY number, polled_at, bronze_id) = 1
