-- uses: stream_story_snapshots
SELECT * FROM stream_story_snapshots ANTI JOIN story_snapshots USING (story_id, poll_id)
