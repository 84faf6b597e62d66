-- Requests, sessions, successes and the top partner of each typed name.
-- uses: validate_author
WITH mentions AS (
  SELECT request_id, session_id, lower(first_name || ' ' || last_name) AS typed_name,
    bool_or(valid) AS resolved
  FROM latest_answers JOIN unique_requests USING (request_id) GROUP BY ALL
), partners AS (
  SELECT a.typed_name, b.typed_name AS top_partner, count(*) AS shared
  FROM mentions a JOIN mentions b ON a.request_id = b.request_id AND a.typed_name <> b.typed_name
  GROUP BY a.typed_name, b.typed_name
  QUALIFY row_number() OVER (PARTITION BY a.typed_name ORDER BY shared DESC, top_partner) = 1
)
SELECT typed_name, count(*) AS n_requests, count(DISTINCT session_id) AS n_sessions,
  count(*) FILTER (resolved) AS n_resolved, top_partner, coalesce(shared, 0) AS partner_requests
FROM mentions LEFT JOIN partners USING (typed_name) GROUP BY ALL
