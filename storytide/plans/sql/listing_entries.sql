-- uses: first_listings
SELECT poll_id, feed_id, listing, (generate_subscripts(story_ids, 1) - 1)::INT AS rank,
    unnest(story_ids) AS story_id, polled_at
FROM first_listings
