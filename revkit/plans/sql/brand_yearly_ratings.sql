WITH {reviews_cte}, {products_cte}, {enriched_cte}
SELECT brand, CAST(year(review_date) AS INTEGER) AS year, count(*) AS n_reviews, avg(rating) AS avg_rating,
       CASE WHEN count(rating) > 0 THEN (count(*) FILTER (WHERE rating < 3)) / count(rating) END AS negative_share
FROM enriched WHERE brand IS NOT NULL AND brand <> '' AND review_date IS NOT NULL GROUP BY 1, 2
