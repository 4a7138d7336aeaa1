WITH {reviews_cte}, {products_cte}
SELECT 'reviews' AS "table", (SELECT count(*) FROM reviews) AS n_rows
UNION ALL SELECT 'products', (SELECT count(*) FROM products)
UNION ALL SELECT 'users', (SELECT count(*) FROM (SELECT DISTINCT reviewerID, reviewerName FROM review_records))
