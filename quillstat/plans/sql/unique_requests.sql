-- Each request once.
SELECT DISTINCT * FROM author_requests
