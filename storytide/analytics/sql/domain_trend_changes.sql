-- uses: analysed_polls, domain_history
WITH grid AS (
    SELECT *, unnest((SELECT list(DISTINCT domain) FROM domain_history)) AS domain
    FROM analysed_polls
)
SELECT domain, poll_id, t AS changed_at,
    coalesce(lag(trend_direction) OVER (PARTITION BY domain ORDER BY t, poll_id), 'absent')
        AS old_label,
    coalesce(trend_direction, 'absent') AS new_label, coalesce(story_count, 0) AS story_count
FROM grid LEFT JOIN domain_history USING (domain, poll_id) QUALIFY old_label <> new_label
