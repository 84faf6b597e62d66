-- The different pairs of books of accepted requests.
-- uses: author_corpus
SELECT url_a, url_b, count(*) AS n_requests
FROM (SELECT min(text_url) AS url_a, max(text_url) AS url_b FROM author_corpus GROUP BY request_id)
WHERE url_a <> url_b GROUP BY ALL
