-- uses: analysed_polls
SELECT poll_id, t AS computed_at,
    count(*) FILTER (first_polled_at <= t) AS comments_seen,
    count(*) FILTER (first_polled_at > t) AS comments_late,
    comments_seen / nullif(comments_seen + comments_late, 0) AS completeness
FROM analysed_polls LEFT JOIN story_comments ON submitted_at BETWEEN t - INTERVAL 24 HOURS AND t
GROUP BY poll_id, t
