-- The lines of each current text, as text files give them back.
-- uses: corpus_lines
SELECT text_url, value FROM corpus_lines
