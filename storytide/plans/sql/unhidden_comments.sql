-- The refreshed comments as a live run sees them: all, whenever they were first polled.
-- uses: refreshed_comments
SELECT * REPLACE ('-infinity'::TIMESTAMPTZ AS first_polled_at) FROM refreshed_comments
