-- uses: added_snapshots
SELECT *, 0 AS stored_from FROM story_snapshots UNION ALL BY NAME SELECT * FROM added_snapshots
