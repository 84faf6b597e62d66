-- Each session up to its first accepted request.
-- uses: request_statuses
WITH counted AS (
  SELECT * FROM request_statuses WHERE session_id IS NOT NULL
  QUALIFY count(*) FILTER (status = 'compared') OVER (
    PARTITION BY session_id ORDER BY requested_at,
    request_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
  ) = 0
), sessions AS (
  SELECT session_id, max(request_id) FILTER (status = 'compared') AS request_id,
    count(*) AS attempts,
    count(*) FILTER (status = 'malformed') AS malformed,
    count(*) FILTER (status IN ('unresolved', 'no_text')) AS refused
  FROM counted GROUP BY session_id
)
SELECT s.*, a.text_url AS text_url_1, b.text_url AS text_url_2
FROM sessions s
LEFT JOIN author_corpus a ON a.request_id = s.request_id AND a.slot = 1
LEFT JOIN author_corpus b ON b.request_id = s.request_id AND b.slot = 2
