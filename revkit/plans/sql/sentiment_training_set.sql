WITH {reviews_cte}, {complete_cte}, {training_cte}
SELECT user_id, product_id, review_epoch, rating, text_cleaned, label, split FROM training
