-- Requests per typed name in the six-hour windows that start every hour.
-- uses: parse_author_requests
SELECT to_timestamp((floor(epoch(requested_at) / 3600) - hours_back) * 3600) AS window_start,
  lower(first_name || ' ' || last_name) AS typed_name, count(DISTINCT request_id) AS n_requests
FROM (SELECT *, unnest(range(6)) AS hours_back FROM parse_author_requests
  JOIN unique_requests USING (request_id))
GROUP BY ALL
