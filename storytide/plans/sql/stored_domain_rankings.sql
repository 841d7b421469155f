-- uses: domain_history
SELECT poll_id,
    row_number() OVER (PARTITION BY poll_id ORDER BY story_count DESC, domain)::INT AS rank,
    domain, story_count, trend_direction, computed_at
FROM domain_history QUALIFY rank <= 5
