WITH {reviews_cte}
SELECT CAST(date_trunc('month', review_date) AS DATE) AS month, count(*) AS n_reviews, avg(rating) AS avg_rating,
       CASE WHEN count(rating) > 0 THEN (count(*) FILTER (WHERE rating < 3)) / count(rating) END AS negative_share
FROM reviews WHERE review_date IS NOT NULL GROUP BY 1
