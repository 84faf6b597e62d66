-- The report on the book of each author of an accepted request, and the reason for each refusal.
-- uses: author_corpus, corpus_report, request_answers
SELECT request_id, slot, first_name || ' ' || last_name AS author_name, coverage, title,
  corpus_report.*
FROM author_corpus JOIN corpus_report USING (text_url)
UNION ALL BY NAME
SELECT request_id, slot, author_name, text_url, 'refused' AS section, 1 AS rank, message AS label
FROM request_answers WHERE message IN ('wrong_form', 'not_found', 'no_text')
