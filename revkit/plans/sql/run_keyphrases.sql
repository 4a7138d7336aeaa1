WITH {reviews_cte}, {complete_cte}, {keyphrase_terms_cte}, {titles_cte},
top AS (
  SELECT product_id, CAST(row_number() OVER (ORDER BY count(*) DESC, product_id) AS INTEGER) AS product_rank
  FROM complete GROUP BY product_id ORDER BY count(*) DESC, product_id LIMIT 3
)
SELECT top.product_rank, d.product_id, coalesce(t.title, 'Unknown Product') AS title, d.side, d.position, d.word, d.freq
FROM kp_distinct d JOIN top ON d.product_id = top.product_id LEFT JOIN titles t ON d.product_id = t.product_id
