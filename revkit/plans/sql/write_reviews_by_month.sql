WITH {reviews_cte}
SELECT strftime(review_date, '%Y-%m') AS review_month, count(*) AS n_rows FROM reviews GROUP BY 1
