-- uses: story_velocity
SELECT row_number() OVER (ORDER BY points_per_hour DESC, story_id)::INT AS rank, story_id,
    points_per_hour
FROM story_velocity QUALIFY rank <= 5
