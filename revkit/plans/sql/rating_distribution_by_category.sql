WITH {reviews_cte}, {products_cte}, {enriched_cte}
SELECT main_cat,
       count(*) FILTER (WHERE rating = 1.0) AS stars_1, count(*) FILTER (WHERE rating = 2.0) AS stars_2,
       count(*) FILTER (WHERE rating = 3.0) AS stars_3, count(*) FILTER (WHERE rating = 4.0) AS stars_4,
       count(*) FILTER (WHERE rating = 5.0) AS stars_5,
       count(*) FILTER (WHERE rating IS NULL OR isnan(rating) OR rating NOT IN (1.0, 2.0, 3.0, 4.0, 5.0)) AS stars_other
FROM enriched GROUP BY main_cat
