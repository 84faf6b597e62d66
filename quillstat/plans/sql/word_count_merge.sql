-- Word counts over all current texts.
-- uses: text_counts
SELECT words, sum(count)::BIGINT AS count, count(*) AS n_texts FROM text_counts GROUP BY words
