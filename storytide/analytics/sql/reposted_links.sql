-- uses: latest_stories
SELECT rtrim(regexp_replace(regexp_replace(
        split_part(url, '#', 1), '^https?://', ''), '^www\.', ''), '/') AS link,
    count(*) AS stories, count(DISTINCT author) AS authors,
    first(story_id ORDER BY submitted_at, story_id) AS first_story_id,
    first(score ORDER BY submitted_at, story_id) AS first_score,
    first(story_id ORDER BY score DESC, story_id) AS best_story_id, max(score) AS best_score
FROM latest_stories WHERE link <> '' GROUP BY link HAVING count(*) > 1
