SELECT comment_id, poll_id, comment.story_id, first_polled_at, title, domain, score
FROM story_comments AS comment LEFT JOIN story_snapshots AS snapshot
    ON comment.story_id = snapshot.story_id AND first_polled_at = polled_at
