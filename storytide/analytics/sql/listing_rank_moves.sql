-- uses: first_listings
WITH compared AS (
    SELECT *, lag(story_ids) OVER (PARTITION BY feed_id, listing ORDER BY polled_at, poll_id)
        AS previous_ids
    FROM first_listings WHERE story_ids IS NOT NULL
), stories AS (
    SELECT *, unnest(list_distinct(previous_ids || story_ids)) AS story_id
    FROM compared WHERE previous_ids IS NOT NULL
)
SELECT poll_id, feed_id, listing, story_id,
    list_position(previous_ids, story_id) - 1 AS previous_rank,
    list_position(story_ids, story_id) - 1 AS rank, CASE
        WHEN previous_rank IS NULL THEN 'entered'
        WHEN rank IS NULL THEN 'left'
        WHEN rank < previous_rank THEN 'up'
        ELSE 'down'
    END AS move
FROM stories WHERE rank IS DISTINCT FROM previous_rank
