WITH {reviews_cte}, {complete_cte}, {titles_cte},
qual AS (SELECT * FROM complete WHERE length(review_text) > 5),
top AS (
  SELECT product_id, CAST(row_number() OVER (ORDER BY count(*) DESC, product_id) AS INTEGER) AS product_rank
  FROM qual GROUP BY product_id ORDER BY count(*) DESC, product_id LIMIT 3
),
w AS (
  SELECT q.product_id, CASE WHEN rating > 3 THEN 'pos' ELSE 'neg' END AS side,
         unnest(string_split(trim(regexp_replace(lower(review_text), '[^a-z ]', ' ', 'g'), ' '), ' ')) AS word
  FROM qual q JOIN top ON q.product_id = top.product_id
),
c AS (
  SELECT product_id, side, word, count(*) AS freq FROM w
  WHERE length(word) >= 4 AND word NOT IN ({english_stop_words}, {keyphrase_extra_words}, {sentiment_extra_words})
  GROUP BY product_id, side, word
),
terms AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY product_id, side ORDER BY freq DESC, word) AS position FROM c) WHERE position <= 50
),
common AS (
  SELECT p.product_id, p.word FROM terms p JOIN terms n ON p.product_id = n.product_id AND p.word = n.word AND p.side = 'pos' AND n.side = 'neg'
),
d AS (
  SELECT product_id, CASE WHEN side = 'pos' THEN 'pro' ELSE 'con' END AS side, position, word, freq FROM (
    SELECT t.product_id, t.side, t.word, t.freq,
           CAST(row_number() OVER (PARTITION BY t.product_id, t.side ORDER BY t.position) AS INTEGER) AS position
    FROM terms t WHERE NOT EXISTS (SELECT 1 FROM common c WHERE c.product_id = t.product_id AND c.word = t.word)
  ) WHERE position <= 8
)
SELECT top.product_rank, d.product_id, coalesce(t.title, 'Unknown Product') AS title, d.side, d.position, d.word, d.freq
FROM d JOIN top ON d.product_id = top.product_id LEFT JOIN titles t ON d.product_id = t.product_id
