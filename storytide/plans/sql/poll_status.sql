-- uses: checked_rows
WITH outcomes AS (
    SELECT poll_id, min(polled_at) AS polled_at,
        count(*) FILTER (entity_type = 'story' AND reasons <> '') AS bad_stories,
        count(*) FILTER (entity_type = 'comment' AND reasons <> '') AS bad_comments,
        count(DISTINCT entity_id) FILTER (entity_type = 'story') AS stories,
        CASE WHEN bad_stories > 0 THEN 'failed_stories' WHEN bad_comments > 0 THEN 'failed_comments'
            ELSE 'complete' END AS status
    FROM checked_rows GROUP BY poll_id
), first_holders AS (
    SELECT poll_id FROM checked_rows JOIN outcomes USING (poll_id)
    WHERE entity_type = 'comment' AND status = 'complete'
    QUALIFY row_number() OVER (PARTITION BY entity_id ORDER BY outcomes.polled_at, poll_id) = 1
)
SELECT poll_id, polled_at, status, bad_stories, bad_comments,
    if(bad_stories > 0, 0, stories) AS snapshots_added,
    (SELECT count(*) FROM first_holders WHERE poll_id = outcomes.poll_id) AS comments_added
FROM outcomes
