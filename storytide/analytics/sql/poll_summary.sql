-- uses: analysed_polls, keyword_history, velocity_history, domain_history
WITH keywords AS (
    SELECT poll_id, count(*) AS size, list(keyword ORDER BY spike_score DESC, keyword)[1:5] AS best
    FROM keyword_history GROUP BY poll_id
), stories AS (
    SELECT poll_id, count(*) AS size,
        list(story_id ORDER BY points_per_hour DESC, story_id)[1:5] AS best
    FROM velocity_history GROUP BY poll_id
), domains AS (
    SELECT poll_id, count(*) AS size, list(domain ORDER BY story_count DESC, domain)[1:5] AS best,
        list(trend_direction ORDER BY story_count DESC, domain)[1:5] AS trends
    FROM domain_history GROUP BY poll_id
)
SELECT poll.poll_id, t AS computed_at,
    (SELECT count(*) FROM story_snapshots WHERE poll_id = poll.poll_id) AS snapshot_rows,
    (SELECT count(*) FROM story_comments WHERE first_polled_at = t) AS comment_rows,
    coalesce(keywords.size, 0) AS keyword_rows, coalesce(stories.size, 0) AS velocity_rows,
    coalesce(domains.size, 0) AS domain_rows, coalesce(keywords.best, []) AS top_keywords,
    coalesce(stories.best, []) AS top_stories, coalesce(domains.best, []) AS top_domains,
    coalesce(domains.trends, []) AS top_domain_trends
FROM analysed_polls AS poll LEFT JOIN keywords USING (poll_id) LEFT JOIN stories USING (poll_id)
    LEFT JOIN domains USING (poll_id)
