WITH {products_cte}
SELECT * FROM products
