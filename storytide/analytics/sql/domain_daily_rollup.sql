-- uses: latest_linked_stories
SELECT CASE WHEN domain IS NULL THEN 'all' WHEN submitted_date IS NULL THEN 'domain' ELSE 'day' END
        AS level,
    domain, submitted_date, count(*) AS stories, count(DISTINCT author) AS authors,
    sum(score)::BIGINT AS points, first(story_id ORDER BY score DESC, story_id) AS best_story_id
FROM (SELECT *, submitted_at::DATE AS submitted_date FROM latest_linked_stories)
GROUP BY ROLLUP (domain, submitted_date) HAVING count(*) > 0
