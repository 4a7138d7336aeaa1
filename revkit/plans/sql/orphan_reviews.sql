SELECT asin, count(*) AS n_reviews, count(DISTINCT reviewerID) AS n_reviewers
FROM review_records WHERE asin NOT IN (SELECT asin FROM product_records WHERE asin IS NOT NULL)
GROUP BY asin
