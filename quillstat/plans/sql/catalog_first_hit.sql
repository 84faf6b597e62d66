-- The first hit of each search.
-- uses: catalog_search
SELECT first_name, last_name, tier, book_id, title, author_name, text_url
FROM catalog_search JOIN book_facts USING (book_id) WHERE hit_no = 1
