"""DuckDB SQL reference implementations that the tests use to cross-check job output.

The queries favour clarity over scalability and assume that ids are unique.
"""

TEXT_DUPLICATES_SQL = r"""
WITH RECURSIVE texts AS (
  SELECT doc_id, regexp_extract_all(
    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
  ) AS words
  FROM documents
), shingles AS (
  SELECT DISTINCT doc_id, unnest([
    array_to_string(words[i:i + 4], ' ') FOR i IN generate_series(1, greatest(len(words) - 4, 1))
  ]) AS shingle
  FROM texts WHERE len(words) > 0
), sizes AS (
  SELECT doc_id, count(shingle) AS n_shingles
  FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
  SELECT one.doc_id AS a, other.doc_id AS b, count(*) AS n_shared
  FROM shingles one JOIN shingles other USING (shingle) GROUP BY ALL
), links AS (
  SELECT a, b FROM shared JOIN sizes x ON a = x.doc_id JOIN sizes y ON b = y.doc_id
  WHERE 100 * n_shared >= 80 * (x.n_shingles + y.n_shingles - n_shared)
), paths(doc_id, reached) AS (
  SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, b FROM paths JOIN links ON reached = a
)
SELECT doc_id, n_shingles, min(reached) AS component_id
FROM sizes JOIN paths USING (doc_id) GROUP BY ALL
"""

EMBEDDING_DUPLICATES_SQL = """
WITH RECURSIVE usable AS MATERIALIZED (
  SELECT vec_id, label, embedding::DOUBLE[] AS vector FROM embeddings
  WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
    AND len([x FOR x IN embedding IF x <> 0]) > 0
), links AS (
  SELECT one.vec_id AS a, other.vec_id AS b FROM usable one JOIN usable other USING (label)
  WHERE a <> b AND list_cosine_similarity(one.vector, other.vector) >= 0.98
), paths(vec_id, reached) AS (
  SELECT vec_id, vec_id FROM embeddings UNION SELECT vec_id, b FROM paths JOIN links ON reached = a
)
SELECT vec_id, (SELECT count(*) FROM links WHERE a = vec_id) AS n_links,
  min(reached) AS component_id, vec_id = min(reached) AS kept
FROM paths GROUP BY vec_id
"""

TARGET_SIMILARITY_SQL = r"""
WITH texts AS (
  -- A space, which no word holds, stands for the end and the start of a document.
  SELECT doc_id, doc_id IN (SELECT doc_id FROM labels WHERE quality = 1 AND toxic = 0) AS in_target,
    regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
  FROM documents
), tokens AS (
  SELECT doc_id, in_target, unnest([' '] || words) AS previous, unnest(words || [' ']) AS word
  FROM texts
), models AS (
  SELECT *, (in_target OR model = 'background')::INT AS weight
  FROM tokens, (VALUES ('target'), ('background')) AS both_models(model)
), elsewhere AS (
  SELECT *,
    sum(weight) OVER (PARTITION BY model) - sum(weight) OVER (PARTITION BY model, doc_id) AS size,
    sum(weight) OVER (PARTITION BY model, word)
      - sum(weight) OVER (PARTITION BY model, doc_id, word) AS n_word,
    sum(weight) OVER (PARTITION BY model, previous)
      - sum(weight) OVER (PARTITION BY model, doc_id, previous) AS n_previous,
    sum(weight) OVER (PARTITION BY model, previous, word)
      - sum(weight) OVER (PARTITION BY model, doc_id, previous, word) AS n_pair
  FROM models
), matched AS (
  SELECT *, min(size) OVER (PARTITION BY doc_id) / greatest(size, 1) AS scale,
    (SELECT count(DISTINCT word) FROM tokens) AS n_distinct
  FROM elsewhere
), losses AS (
  SELECT *, (scale * n_word + 1) / (scale * size + n_distinct) AS alone,
    -log2((scale * n_pair + 1000 * alone) / (scale * n_previous + 1000)) AS loss
  FROM matched
)
SELECT doc_id, in_target, count(*) // 2 AS n_tokens,
  avg(loss) FILTER (model = 'target') AS target_entropy,
  avg(loss) FILTER (model = 'background') AS background_entropy,
  target_entropy - background_entropy AS score
FROM losses GROUP BY doc_id, in_target
"""
