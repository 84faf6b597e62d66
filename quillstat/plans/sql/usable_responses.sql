-- Successful responses whose body is JSON with a list of results.
SELECT response_id, search_text, fetched_at, (doc ->> 'count')::BIGINT AS total_hits,
  (doc -> 'results')::JSON[] AS results
FROM (SELECT *, if(json_valid(body), body, NULL)::JSON AS doc FROM catalog_responses
  WHERE http_status = 200)
WHERE json_type(doc, 'results') = 'ARRAY'
