-- The tokens of every good download.
-- uses: good_downloads, english_stop_words
WITH chunks AS (
  SELECT download_id, unnest(regexp_extract_all(lower(text), '[^ —\r\n]+')) AS chunk
  FROM good_downloads
), pieces AS (
  SELECT chunk, generate_subscripts(pieces, 1) AS piece_no, unnest(pieces) AS piece
  FROM (SELECT DISTINCT chunk,
    regexp_extract_all(chunk, '[^[:punct:]—\p{Nd}\pZ\t-\r\x1c-\x1f\x85]+') AS pieces FROM chunks)
), chunk_tokens AS (
  SELECT chunk, arg_max(piece, piece_no) || ' ' AS words
  FROM pieces WHERE piece NOT IN (SELECT word FROM english_stop_words) GROUP BY chunk
)
SELECT download_id, words FROM chunks JOIN chunk_tokens USING (chunk)
