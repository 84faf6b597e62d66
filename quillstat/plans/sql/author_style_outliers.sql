-- The cosine between each book's stop words and those of its author's other books.
-- uses: line_pieces, book_facts
WITH uses AS (
  SELECT author_name, book_id, piece, count(*) AS own
  FROM line_pieces JOIN book_facts USING (book_id) WHERE is_stop AND author_name IS NOT NULL
  GROUP BY ALL
), books AS (
  SELECT author_name, book_id FROM uses GROUP BY author_name, book_id
  QUALIFY count(*) OVER (PARTITION BY author_name) >= 3
), vectors AS (
  SELECT book_id, author_name, coalesce(own, 0) AS x, pooled - x AS y
  FROM books JOIN (SELECT author_name, piece, sum(own) AS pooled FROM uses GROUP BY ALL)
    USING (author_name)
  LEFT JOIN uses USING (author_name, book_id, piece)
)
SELECT book_id, author_name, sum(x * y) / sqrt(sum(x * x) * sum(y * y)) AS similarity,
  row_number() OVER (PARTITION BY author_name ORDER BY round(similarity, 9), book_id) AS rank
FROM vectors GROUP BY book_id, author_name
