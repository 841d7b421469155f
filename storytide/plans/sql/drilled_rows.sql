-- The raw rows whose promotion the drill lets through.
-- uses: drilled_polls
SELECT bronze.* FROM bronze JOIN drilled_polls USING (poll_id)
WHERE fails_in > if(entity_type = 'story', 1, 2)
