WITH {reviews_cte}, {products_cte}, {enriched_cte},
per_user AS (
  SELECT brand, user_id, count(*) AS n_reviews, CAST(sum(helpful_votes) AS BIGINT) AS votes
  FROM enriched WHERE brand IS NOT NULL AND brand <> '' GROUP BY brand, user_id
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY brand ORDER BY votes DESC, user_id) AS INTEGER) AS position FROM per_user
)
SELECT brand, position, user_id, n_reviews, votes FROM ranked WHERE position <= 3
