-- uses: corpus_pieces
WITH defaults AS (
    -- The default stopwords.
    SELECT unnest(regexp_extract_all('
        a about again all an and any are as ask at be been being but by can could did do does down
        for from had has have he her his hn how i if in into is it its new no not now of on or our
        out over she should show so that the them then these they this those to under up was we were
        what when where who why will with would you your', '[a-z]+')) AS word
)
SELECT word, word IN (SELECT word FROM defaults) AS is_default, count(keyword) AS removed
FROM (SELECT word FROM defaults UNION SELECT word FROM stopwords)
    LEFT JOIN corpus_pieces ON keyword = word AND source = 'comment' AND length(keyword) >= 3
GROUP BY word
