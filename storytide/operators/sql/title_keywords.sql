-- uses: keyword_uses
SELECT DISTINCT story_id, keyword FROM keyword_uses WHERE source = 'title'
