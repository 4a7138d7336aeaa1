WITH {reviews_cte}, {complete_cte}, {training_cte}
SELECT user_id, product_id, review_epoch, label, split, tokens FROM token_rows
