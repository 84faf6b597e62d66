-- The word lists, class totals and scores of each current text.
-- uses: text_counts, profile_refresh
SELECT text_url, section,
  row_number() OVER (PARTITION BY text_url, section ORDER BY count DESC, words)::INT AS rank,
  words AS label, count, NULL::DOUBLE AS score
FROM (
  SELECT *, unnest(['all',
    CASE WHEN length(words) <= 7 THEN 'Small' WHEN length(words) <= 14 THEN 'medium'
      ELSE 'Large' END]) AS section
  FROM text_counts
) QUALIFY rank <= 20
UNION ALL
SELECT text_url, 'classes', unnest([1, 2, 3]), unnest(['Small', 'medium', 'Large']),
  unnest([small_words, medium_words, large_words]), NULL
FROM profile_refresh
UNION ALL
SELECT text_url, 'scores', unnest([1, 2, 3]),
  unnest(['coleman_liau_index', 'fog_index', 'smog_grade']),
  NULL, unnest([coleman_liau_index, fog_index, smog_grade])
FROM profile_refresh
