WITH {reviews_cte},
w AS (
  SELECT unnest(string_split_regex(regexp_replace(lower(review_text), '[^a-z ]', ' ', 'g'), '[ \t\n\x0B\f\r]')) AS word
  FROM reviews WHERE review_text IS NOT NULL AND length(review_text) > 10
)
SELECT word, count(*) AS freq FROM w
WHERE word <> '' AND word NOT IN ({english_stop_words})
GROUP BY word HAVING count(*) >= 50
