SELECT comment_id, comment.story_id, comment.submitted_at, polled_at AS snapshot_at, title, score,
    story_type
FROM story_comments AS comment LEFT JOIN story_snapshots AS snapshot
    ON comment.story_id = snapshot.story_id AND polled_at <= comment.submitted_at
QUALIFY row_number() OVER (PARTITION BY comment_id ORDER BY polled_at DESC, poll_id DESC) = 1
