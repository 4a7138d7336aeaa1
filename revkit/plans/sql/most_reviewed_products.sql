WITH {reviews_cte}
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, product_id) AS INTEGER) AS position, product_id, count(*) AS n_reviews
FROM reviews WHERE product_id IS NOT NULL AND review_text IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating)
GROUP BY product_id ORDER BY n_reviews DESC, product_id LIMIT 3
