WITH {reviews_cte}, {complete_cte}, {training_cte},
n AS (SELECT count(*) AS n_train FROM token_rows WHERE split = 'train'),
c AS (
  SELECT t.rid, concat_ws('|', coalesce(t.user_id, ''), coalesce(t.product_id, ''), coalesce(CAST(t.review_epoch AS VARCHAR), '')) AS row_key,
         w.term, count(*) AS cnt
  FROM token_rows t, unnest(t.tokens) AS w(term)
  GROUP BY 1, 2, 3
)
SELECT c.row_key, c.term, CAST(c.cnt AS INTEGER) AS count, c.cnt * ln((n.n_train + 1.0) / (v.doc_freq + 1.0)) AS tfidf
FROM c JOIN vocab v ON c.term = v.term, n
