-- uses: checked_rows, latest_stories
WITH offers AS (
    SELECT story_id, polled_at, title, url, score, comment_count, NULL AS bronze_id
    FROM latest_stories
    UNION ALL
    SELECT entity_id, polled_at, title, url, score, comment_count, bronze_id
    FROM checked_rows WHERE entity_type = 'story' AND reasons = ''
)
SELECT * EXCLUDE (bronze_id), CASE
    WHEN bronze_id IS NULL THEN 'kept'
    WHEN story_id IN (SELECT story_id FROM latest_stories) THEN 'updated'
    ELSE 'inserted'
END AS action
FROM offers
QUALIFY row_number() OVER (PARTITION BY story_id ORDER BY polled_at DESC, bronze_id NULLS FIRST) = 1
