-- uses: domain_history
-- binds: analysed_polls = latest_poll
SELECT * FROM domain_history
