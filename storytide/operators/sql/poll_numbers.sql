-- uses: analysed_polls
SELECT *, row_number() OVER (ORDER BY t, poll_id) AS number FROM analysed_polls
