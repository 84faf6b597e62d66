-- The profile of each source's documents together.
-- uses: english_stop_words
WITH chunks AS (
  SELECT doc_id, unnest(regexp_extract_all(lower(text), '[^ —\r\n]+')) AS chunk FROM documents
), pieces AS (
  SELECT chunk, generate_subscripts(pieces, 1) AS piece_no, unnest(pieces) AS piece
  FROM (SELECT DISTINCT chunk,
    regexp_extract_all(chunk, '[^[:punct:]—\p{Nd}\pZ\t-\r\x1c-\x1f\x85]+') AS pieces FROM chunks)
), chunk_tokens AS (
  SELECT chunk, arg_max(piece, piece_no) || ' ' AS words
  FROM pieces WHERE piece NOT IN (SELECT word FROM english_stop_words) GROUP BY chunk
)
SELECT source, count(DISTINCT doc_id) AS n_documents,
  count(words) AS total_words,
  count(DISTINCT words) AS distinct_words,
  count(*) FILTER (length(words) > 7) AS complex_words,
  coalesce(sum(length(words)), 0)::BIGINT AS total_chars,
  nullif(count(*) FILTER (length(words) <= 7), 0) AS small_words,
  nullif(count(*) FILTER (length(words) BETWEEN 8 AND 14), 0) AS medium_words,
  nullif(count(*) FILTER (length(words) > 14), 0) AS large_words,
  0.4e0 * (total_words / nullif(distinct_words, 0) + 100 * complex_words / total_words)
    AS fog_index,
  5.8e0 * total_chars / nullif(total_words, 0) - 29.6e0 * total_words / distinct_words - 16
    AS coleman_liau_index,
  sqrt(30 * complex_words / nullif(distinct_words, 0)) + 3 AS smog_grade
FROM documents LEFT JOIN chunks USING (doc_id) LEFT JOIN chunk_tokens USING (chunk) GROUP BY source
