-- The catalog with plain columns.
SELECT book_id, result_rank, title, lang, subjects, authors,
  authors[1].name AS author_name, authors[1].birth_year AS birth_year,
  formats['text/plain'] AS text_url
FROM catalog_books
