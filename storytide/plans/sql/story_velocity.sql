-- uses: velocity_history
-- binds: analysed_polls = latest_poll
SELECT * FROM velocity_history
