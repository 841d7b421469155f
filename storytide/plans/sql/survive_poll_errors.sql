-- uses: refreshed_rows, drilled_polls
-- binds: analysed_polls = raw_polls, raw_rows = drilled_rows
WITH steps AS (
    SELECT poll_id, fails_in, unnest([1, 2, 3, 4, 5]) AS place, unnest([
        'story_snapshots', 'story_comments', 'trending_keywords', 'story_velocity', 'domain_stats'
    ]) AS step
    FROM drilled_polls
), counts AS (
    SELECT poll_id, table_name AS step, count(*) AS stored FROM refreshed_rows GROUP BY ALL
)
SELECT poll_id, step,
    CASE WHEN place < fails_in THEN 'done' WHEN place = fails_in THEN 'failed' ELSE 'skipped' END
        AS outcome,
    if(place < fails_in, coalesce(stored, 0), 0) AS rows_added
FROM steps LEFT JOIN counts USING (poll_id, step)
