-- Chunks with spaces for ASCII punctuation.
-- uses: split_words
SELECT * REPLACE (regexp_replace(words, '[[:punct:]]', ' ', 'g') AS words) FROM split_words
