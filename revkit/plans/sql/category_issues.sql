WITH {reviews_cte}, {products_cte}, {enriched_cte},
agg AS (
  SELECT main_cat, count(rating) AS total_reviews,
         sum(CAST(round(rating * 1000000) AS HUGEINT)) AS rating_micro,
         count(*) FILTER (WHERE rating < 3) AS n_neg
  FROM enriched GROUP BY main_cat
), r AS (
  SELECT main_cat, total_reviews,
         CAST((2 * rating_micro + total_reviews * 10000) // (2 * total_reviews * 10000) AS DOUBLE) / 100 AS avg_rating,
         CAST((2 * CAST(n_neg AS HUGEINT) * 10000 + total_reviews) // (2 * total_reviews) AS DOUBLE) / 10000 AS negative_ratio
  FROM agg WHERE total_reviews > 100
)
SELECT CAST(row_number() OVER (ORDER BY negative_ratio DESC, main_cat ASC NULLS FIRST) AS INTEGER) AS position,
       main_cat, total_reviews, avg_rating, negative_ratio
FROM r
