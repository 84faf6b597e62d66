-- The frequency table of each current text, with the text's number of tokens.
-- uses: current_texts, download_tokens
SELECT text_url, words, count(*) AS count, sum(count(*)) OVER (PARTITION BY text_url) AS size
FROM current_texts JOIN download_tokens USING (download_id) GROUP BY text_url, words
