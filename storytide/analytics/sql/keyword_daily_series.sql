-- uses: keyword_uses
SELECT keyword, submitted_at::DATE AS submitted_date, count(*) AS occurrences,
    count(DISTINCT (source, item_id)) AS text_count,
    count(*) / sum(count(*)) OVER (PARTITION BY submitted_date) AS day_share,
    sum(count(*)) OVER (PARTITION BY keyword ORDER BY submitted_date
        RANGE INTERVAL 6 DAYS PRECEDING)::BIGINT AS occurrences_7d
FROM keyword_uses GROUP BY keyword, submitted_date
