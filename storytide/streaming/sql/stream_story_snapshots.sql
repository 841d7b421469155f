-- uses: checked_rows
SELECT entity_id AS story_id, poll_id, polled_at, title, url,
    regexp_replace(nullif(regexp_extract(url, '^(?:https?://)?([^/:]+)', 1), ''), '^www\.', '')
        AS domain,
    author, score, comment_count, source_listing AS story_type, submitted_at
FROM checked_rows WHERE entity_type = 'story' AND reasons = ''
QUALIFY row_number() OVER (PARTITION BY entity_id, poll_id ORDER BY bronze_id) = 1
