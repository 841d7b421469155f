-- uses: latest_stories
WITH RECURSIVE traits AS (
    SELECT story_id, 'url' AS kind, url AS trait FROM latest_stories
    UNION ALL
    SELECT story_id, 'title', trim(regexp_replace(
        translate(title, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[\t-\r ]+', ' ', 'g'), ' ')
    FROM latest_stories
), links AS (
    SELECT DISTINCT a.story_id AS source, b.story_id AS target
    FROM traits AS a JOIN traits AS b USING (kind, trait) WHERE trait <> ''
), reach AS (
    SELECT story_id, story_id AS member FROM latest_stories
    UNION
    SELECT story_id, target FROM reach JOIN links ON member = source
)
SELECT reach.story_id, min(member) AS cluster_id, count(*) AS cluster_size,
    sum(score)::BIGINT AS cluster_points
FROM reach JOIN latest_stories ON member = latest_stories.story_id GROUP BY reach.story_id
