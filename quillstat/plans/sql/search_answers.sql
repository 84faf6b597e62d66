-- Both searches of each requested author with every usable response to them, if any.
-- uses: parse_author_requests, catalog_scan
WITH searches AS (
  SELECT *, unnest([1, 2]) AS tier, unnest([
      lower('complete works ' || first_name || ' ' || last_name), first_name || ' ' || last_name
    ]) AS search_text
  FROM parse_author_requests
), hits AS (
  SELECT *, regexp_extract_all(author_name, '[^\pZ\t-\r\x1c-\x1f\x85]+') AS parts
  FROM catalog_scan WHERE result_no = 1 AND total_hits IS DISTINCT FROM 0
)
SELECT request_id, slot, tier, first_name, last_name, response_id, fetched_at, title, author_name,
  text_url,
  result_no IS NOT NULL AS has_hit,
  coalesce(lower(left(parts[1], -1)) = last_name AND lower(parts[2]) = first_name, false)
    AS by_author,
  by_author AND text_url IS NOT NULL AS valid
FROM searches LEFT JOIN usable_responses USING (search_text) LEFT JOIN hits USING (response_id)
