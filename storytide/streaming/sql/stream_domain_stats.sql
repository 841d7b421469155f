-- uses: domain_stats
SELECT domain, story_count, avg_score, trend_direction FROM domain_stats
