WITH stories AS (
    SELECT min(polled_at)::DATE AS first_date,
        first(story_type ORDER BY polled_at, poll_id) AS first_listing,
        (epoch_us(min(polled_at) FILTER (story_type = 'top')) - epoch_us(min(polled_at))) / 6e7
            AS wait
    FROM story_snapshots GROUP BY story_id
)
SELECT first_date, first_listing, count(*) AS stories, count(wait) AS reached_top,
    count(wait) / count(*) AS top_share, median(wait) AS median_minutes
FROM stories WHERE first_listing <> 'top' GROUP BY ALL
