-- uses: title_keywords, latest_stories
WITH counted AS (
    SELECT *, count(*) OVER (PARTITION BY keyword) AS titles FROM title_keywords
)
SELECT a.keyword AS keyword_a, b.keyword AS keyword_b, count(*) AS together, a.titles AS titles_a,
    b.titles AS titles_b,
    count(*) * (SELECT count(*) FROM latest_stories) / (a.titles * b.titles) AS lift
FROM counted AS a JOIN counted AS b ON a.story_id = b.story_id AND a.keyword < b.keyword
GROUP BY a.keyword, b.keyword, a.titles, b.titles HAVING count(*) >= 3
