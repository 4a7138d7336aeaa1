WITH {reviews_cte}, {products_cte}, {enriched_cte},
agg AS (
  SELECT brand, count(*) AS sales_volume,
         count(price) AS n_price,
         sum(CAST(round(price * 1000000) AS HUGEINT)) AS price_micro,
         count(rating) AS n_rating,
         sum(CAST(round(rating * 1000000) AS HUGEINT)) AS rating_micro
  FROM enriched WHERE brand IS NOT NULL AND brand <> '' GROUP BY brand
), r AS (
  SELECT brand, sales_volume,
         CASE WHEN n_price > 0 THEN CAST((2 * price_micro + n_price * 10000) // (2 * n_price * 10000) AS DOUBLE) / 100 END AS avg_price,
         CASE WHEN n_price > 0 THEN CAST((2 * price_micro + 10000) // 20000 AS DOUBLE) / 100 END AS estimated_revenue,
         CASE WHEN n_rating > 0 THEN CAST((2 * rating_micro + n_rating * 10000) // (2 * n_rating * 10000) AS DOUBLE) / 100 END AS avg_rating
  FROM agg
)
SELECT CAST(row_number() OVER (ORDER BY estimated_revenue DESC NULLS LAST, brand) AS INTEGER) AS position,
       brand, sales_volume, avg_price, estimated_revenue, avg_rating
FROM r ORDER BY estimated_revenue DESC NULLS LAST, brand LIMIT 50
