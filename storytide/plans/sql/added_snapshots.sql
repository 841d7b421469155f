-- The snapshots that refreshing the analysed polls adds.
-- uses: promote_story_snapshots, poll_numbers
SELECT snapshot.*, number AS stored_from
FROM promote_story_snapshots AS snapshot JOIN poll_numbers USING (poll_id)
