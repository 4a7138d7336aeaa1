WITH {reviews_cte}, {ratings_cte},
tr AS (SELECT * FROM split WHERE split = 'train'),
m AS (SELECT count(*) AS n_train, avg(rating) AS train_mean FROM tr),
scored AS (
  SELECT * FROM split WHERE split = 'test'
    AND user_id IN (SELECT user_id FROM tr) AND product_id IN (SELECT product_id FROM tr)
)
SELECT m.n_train, (SELECT count(*) FROM scored) AS n_scored, m.train_mean,
       (SELECT sqrt(avg((rating - m.train_mean) ^ 2)) FROM scored) AS rmse
FROM m
