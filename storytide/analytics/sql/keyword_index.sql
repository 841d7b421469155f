-- uses: keyword_uses
SELECT keyword, source, item_id, story_id, submitted_at, count(*) AS occurrences
FROM keyword_uses GROUP BY ALL
