-- Both sides of each compared pair whose texts have tokens.
-- uses: compared_pairs, profile_refresh
SELECT url_a, url_b, side, own.*, other_url, other.total_words AS other_size
FROM (
  SELECT *, unnest(['a', 'b']) AS side, unnest([url_a, url_b]) AS own_url,
    unnest([url_b, url_a]) AS other_url
  FROM compared_pairs
)
JOIN profile_refresh own ON own.text_url = own_url
JOIN profile_refresh other ON other.text_url = other_url
WHERE own.total_words > 0 AND other.total_words > 0
