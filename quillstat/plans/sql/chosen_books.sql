-- The hit of each requested author's first valid tier.
-- uses: latest_answers
SELECT request_id, slot, first_name, last_name, if(tier = 1, 'complete', 'partial') AS coverage,
  title, text_url
FROM latest_answers WHERE valid QUALIFY tier = min(tier) OVER (PARTITION BY request_id, slot)
