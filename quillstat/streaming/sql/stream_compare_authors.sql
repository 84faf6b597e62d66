-- Each request's status and, if it is compared, both books' scores.
-- uses: request_statuses, compare_authors
SELECT r.request_id, status,
  a.text_url AS text_url_1, a.fog_index AS fog_index_1,
  a.coleman_liau_index AS coleman_liau_index_1, a.smog_grade AS smog_grade_1,
  b.text_url AS text_url_2, b.fog_index AS fog_index_2,
  b.coleman_liau_index AS coleman_liau_index_2, b.smog_grade AS smog_grade_2
FROM request_statuses r
LEFT JOIN compare_authors a ON a.request_id = r.request_id AND a.slot = 1
LEFT JOIN compare_authors b ON b.request_id = r.request_id AND b.slot = 2
