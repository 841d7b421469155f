-- uses: poll_cycle
-- binds: analysed_polls = announced_polls
SELECT * FROM poll_cycle
