WITH {reviews_cte}
SELECT product_id, count(*) AS n_reviews, count(rating) AS n_rated, avg(rating) AS avg_rating,
       count(DISTINCT user_id) AS n_users, CAST(sum(helpful_votes) AS BIGINT) AS helpful_votes,
       min(review_date) AS first_review_date, max(review_date) AS last_review_date
FROM reviews GROUP BY product_id
