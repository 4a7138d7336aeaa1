WITH {reviews_cte},
w AS (SELECT unnest(string_split(lower(regexp_replace(review_text, '[^a-zA-Z ]', '', 'g')), ' ')) AS word FROM reviews WHERE review_text IS NOT NULL),
c AS (SELECT word, count(*) AS approx_freq FROM w WHERE length(word) >= 4 AND word NOT IN ({english_stop_words}, {keyphrase_extra_words}) GROUP BY word)
SELECT CAST(row_number() OVER (ORDER BY approx_freq DESC, word) AS INTEGER) AS position, word, approx_freq
FROM c ORDER BY approx_freq DESC, word LIMIT 100
