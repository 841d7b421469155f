-- uses: corpus_pieces
SELECT * FROM corpus_pieces
WHERE length(keyword) >= 3 AND keyword NOT IN (SELECT word FROM stopwords)
