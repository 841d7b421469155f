-- uses: title_keywords
WITH sized AS (
    SELECT *, count(*) OVER (PARTITION BY story_id) AS size FROM title_keywords QUALIFY size >= 3
)
SELECT a.story_id AS story_a, b.story_id AS story_b,
    count(*) / (a.size + b.size - count(*)) AS similarity
FROM sized AS a JOIN sized AS b ON a.keyword = b.keyword AND a.story_id < b.story_id
GROUP BY a.story_id, b.story_id, a.size, b.size
HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
