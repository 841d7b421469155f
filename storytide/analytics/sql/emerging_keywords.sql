-- uses: keyword_uses, latest_poll
SELECT keyword, count(*) AS occurrences, count(DISTINCT story_id) AS stories,
    min(submitted_at) AS first_used_at,
    first(story_id ORDER BY submitted_at, story_id) AS first_story_id
FROM keyword_uses GROUP BY keyword
HAVING first_used_at >= (SELECT t - INTERVAL 24 HOURS FROM latest_poll)
