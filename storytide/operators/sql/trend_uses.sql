-- The keyword uses that count at the latest poll.
-- uses: keyword_uses, latest_poll
SELECT keyword_uses.*, poll_id, t, submitted_at >= t - INTERVAL 24 HOURS AS is_recent
FROM keyword_uses JOIN latest_poll ON active_at >= t - INTERVAL 168 HOURS
