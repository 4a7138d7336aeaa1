WITH {reviews_cte}, {products_cte}, {enriched_cte}
SELECT brand, main_cat, count(*) AS n_reviews, avg(rating) AS avg_rating, avg(price) AS avg_price
FROM enriched WHERE brand IS NOT NULL AND brand <> '' GROUP BY brand, main_cat
