-- uses: refreshed_rows
-- binds: analysed_polls = next_waiting_poll
SELECT * FROM refreshed_rows
