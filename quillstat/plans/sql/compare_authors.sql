-- Both authors of each accepted request with their profiles.
-- uses: author_corpus, profile_refresh
SELECT a.* EXCLUDE (download_id, n_chars), p.* EXCLUDE (text_url, download_id, fetched_at)
FROM author_corpus a JOIN profile_refresh p ON a.text_url = p.text_url
