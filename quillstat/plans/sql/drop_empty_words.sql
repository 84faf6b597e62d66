-- The chunks that have a token, reduced to it.
-- uses: remove_stopwords
SELECT * FROM remove_stopwords WHERE words <> ''
