WITH {reviews_cte}, {products_cte}, {enriched_cte}
SELECT brand, CAST(year(review_date) AS INTEGER) AS year, count(*) AS n_reviews,
       count(*) FILTER (WHERE helpful_votes > 0) AS n_helpful,
       (count(*) FILTER (WHERE helpful_votes > 0)) / count(*) AS helpful_share
FROM enriched WHERE brand IS NOT NULL AND brand <> '' AND review_date IS NOT NULL GROUP BY 1, 2
