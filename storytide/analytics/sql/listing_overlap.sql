-- uses: listing_entries
WITH names AS (
    SELECT DISTINCT poll_id, unnest(['ask', 'new', 'show', 'top']) AS listing FROM listing_responses
), members AS (
    SELECT poll_id, listing, list_distinct(list(story_id)) AS ids
    FROM names LEFT JOIN listing_entries USING (poll_id, listing) GROUP BY ALL
)
SELECT a.poll_id, a.listing AS listing_a, b.listing AS listing_b,
    len(list_intersect(a.ids, b.ids)) AS in_both, len(a.ids) - in_both AS only_a,
    len(b.ids) - in_both AS only_b, in_both / nullif(in_both + only_a + only_b, 0) AS jaccard
FROM members AS a JOIN members AS b ON a.poll_id = b.poll_id AND a.listing < b.listing
