-- The two names of each request that has four parts.
-- uses: unique_requests
SELECT request_id, unnest([1, 2]) AS slot, unnest([parts[1], parts[3]]) AS first_name,
  unnest([left(parts[2], -1), parts[4]]) AS last_name
FROM (SELECT *, regexp_extract_all(raw, '[^\pZ\t-\r\x1c-\x1f\x85]+') AS parts FROM unique_requests)
WHERE len(parts) = 4
