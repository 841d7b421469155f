-- uses: trend_uses, trending_keywords
SELECT keyword,
    row_number() OVER (PARTITION BY keyword ORDER BY count(*) DESC, story_id)::INT AS rank,
    story_id, count(*) AS mentions, count(*) / recent_count AS mention_share
FROM trend_uses JOIN trending_keywords USING (keyword)
WHERE is_recent AND 7 * recent_count > baseline_count
GROUP BY keyword, story_id, recent_count QUALIFY rank <= 5
