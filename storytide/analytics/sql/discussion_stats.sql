-- uses: latest_stories
SELECT story_id, count(comment_id) AS direct_comments, count(DISTINCT comment.author) AS commenters,
    count(*) FILTER (comment.author = story.author) AS own_comments,
    (epoch_us(min(comment.submitted_at)) - epoch_us(story.submitted_at)) / 1e6
        AS first_reply_seconds,
    comment_count AS reported_comments,
    CASE WHEN comment_count > 0 THEN count(comment_id) / comment_count END AS captured_share
FROM latest_stories AS story LEFT JOIN story_comments AS comment USING (story_id)
GROUP BY story_id, story.submitted_at, comment_count
