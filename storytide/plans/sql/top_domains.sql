-- uses: domain_stats
SELECT row_number() OVER (ORDER BY story_count DESC, domain)::INT AS rank, domain, story_count,
    trend_direction
FROM domain_stats QUALIFY rank <= 5
