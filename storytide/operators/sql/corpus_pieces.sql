-- Every cleaned piece of the latest titles and of all comments.
-- `active_at` is the time by which a text enters the lookback.
-- uses: latest_stories
WITH texts AS (
    SELECT 'title' AS source, story_id AS item_id, story_id, submitted_at, polled_at AS active_at,
        title AS text
    FROM latest_stories
    UNION ALL
    SELECT 'comment', comment_id, story_id, submitted_at, submitted_at, text FROM story_comments
), split AS (
    SELECT *, regexp_split_to_array(text, '[\t-\r ]+') AS pieces FROM texts
)
SELECT * EXCLUDE (text, pieces), generate_subscripts(pieces, 1) AS place,
    regexp_replace(lower(unnest(pieces)), '[^a-z0-9]', '', 'g') AS keyword
FROM split
