-- uses: trending_keywords
SELECT keyword, recent_count, baseline_count, spike_score FROM trending_keywords
