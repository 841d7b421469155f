-- uses: keyword_uses
SELECT date_trunc('hour', submitted_at) AS hour_start, keyword, count(*) AS occurrences,
    count(DISTINCT item_id) AS comment_count
FROM keyword_uses WHERE source = 'comment' GROUP BY ALL
