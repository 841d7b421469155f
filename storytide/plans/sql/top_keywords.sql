-- uses: trending_keywords
SELECT row_number() OVER (ORDER BY spike_score DESC, keyword)::INT AS rank, keyword, spike_score
FROM trending_keywords QUALIFY rank <= 5
