-- uses: added_comments
SELECT *, 0 AS stored_from FROM story_comments UNION ALL BY NAME SELECT * FROM added_comments
