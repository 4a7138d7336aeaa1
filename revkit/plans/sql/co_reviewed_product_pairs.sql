WITH links AS (SELECT DISTINCT reviewerID, asin FROM review_records WHERE reviewerID IS NOT NULL AND asin IS NOT NULL)
SELECT a.asin AS product_a, b.asin AS product_b, count(*) AS n_reviewers
FROM links a JOIN links b ON a.reviewerID = b.reviewerID AND a.asin < b.asin
GROUP BY ALL HAVING count(*) >= 2
