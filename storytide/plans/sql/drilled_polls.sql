-- Each raw poll with the step, from 1 to 5, in which the drill fails it; 6 if it is spared.
-- uses: raw_polls
SELECT poll_id, row_number() OVER (ORDER BY t, poll_id) AS number,
    if(number % 4 = 0, (number // 4 - 1) % 5 + 1, 6) AS fails_in
FROM raw_polls
