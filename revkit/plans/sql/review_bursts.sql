WITH {reviews_cte},
daily AS (
  SELECT user_id, review_date, count(*) AS n FROM reviews
  WHERE user_id IS NOT NULL AND review_date IS NOT NULL GROUP BY user_id, review_date
),
marked AS (
  SELECT *, CASE WHEN lag(review_date) OVER (PARTITION BY user_id ORDER BY review_date) IS NULL
                   OR review_date - lag(review_date) OVER (PARTITION BY user_id ORDER BY review_date) > 3
                 THEN 1 ELSE 0 END AS starts
  FROM daily
),
runs AS (
  SELECT *, sum(starts) OVER (PARTITION BY user_id ORDER BY review_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
  FROM marked
)
SELECT user_id, min(review_date) AS burst_start, max(review_date) AS burst_end, CAST(sum(n) AS BIGINT) AS n_reviews, count(*) AS n_days
FROM runs GROUP BY user_id, run HAVING sum(n) >= 5
