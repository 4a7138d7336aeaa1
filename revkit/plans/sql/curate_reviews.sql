WITH {reviews_cte}
SELECT user_id, product_id, rating, review_text, helpful_votes, review_epoch, review_date, summary, verified, style, image FROM reviews
