WITH {reviews_cte}, {ratings_cte}
SELECT user_id, product_id, user_index, product_index, rating, split FROM split
