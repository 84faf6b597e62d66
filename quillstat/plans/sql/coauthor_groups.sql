-- Authors grouped by everyone whom chains of shared books reach.
WITH RECURSIVE credits AS (
  SELECT DISTINCT * FROM (SELECT book_id, unnest(authors).name AS author_name FROM catalog_books)
  WHERE author_name IS NOT NULL
), links AS (
  SELECT DISTINCT a.author_name AS one, b.author_name AS other FROM credits a
  JOIN credits b USING (book_id)
), reached AS (
  SELECT one AS author_name, other FROM links
  UNION
  SELECT author_name, links.other FROM reached JOIN links ON reached.other = links.one
), members AS (
  SELECT author_name, min(other) AS group_name FROM reached GROUP BY ALL
), sizes AS (
  SELECT group_name, count(DISTINCT author_name) AS group_size,
    count(DISTINCT book_id) AS group_books
  FROM members JOIN credits USING (author_name) GROUP BY ALL
)
SELECT author_name, group_name, group_size, group_books FROM members JOIN sizes USING (group_name)
