WITH {reviews_cte}, {products_cte}, {enriched_cte}
SELECT user_id, product_id, rating, helpful_votes, brand, main_cat, price FROM enriched
