WITH marked AS (
    SELECT *, row_number() OVER series AS place, count(*) OVER (PARTITION BY story_id) AS total,
        title IS DISTINCT FROM lag(title) OVER series OR url IS DISTINCT FROM lag(url) OVER series
            AS is_new
    FROM story_snapshots WINDOW series AS (PARTITION BY story_id ORDER BY polled_at, poll_id)
)
SELECT story_id, row_number() OVER starts::INT AS revision, title, url, polled_at AS valid_from,
    lead(polled_at) OVER starts AS valid_to,
    coalesce(lead(place) OVER starts, total + 1) - place AS snapshots
FROM marked WHERE is_new WINDOW starts AS (PARTITION BY story_id ORDER BY place)
