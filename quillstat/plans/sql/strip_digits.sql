-- Chunks with spaces for punctuation and numbers.
-- uses: strip_punctuation
SELECT * REPLACE (regexp_replace(words, '\p{Nd}+', ' ', 'g') AS words) FROM strip_punctuation
