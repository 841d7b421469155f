SELECT own.comment_id, own.story_id AS parent_id, own.submitted_at,
    if(parent.comment_id IS NULL, 'unknown', 'comment') AS parent_kind,
    CASE WHEN parent.story_id IN (SELECT story_id FROM story_snapshots) THEN parent.story_id END
        AS suggested_story_id
FROM story_comments AS own LEFT JOIN story_comments AS parent ON own.story_id = parent.comment_id
WHERE own.story_id NOT IN (SELECT story_id FROM story_snapshots)
