-- The comments, each with the number of the first poll that finds it stored.
SELECT *, 0 AS stored_from FROM story_comments
