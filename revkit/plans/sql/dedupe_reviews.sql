SELECT reviewerID, asin, unixReviewTime, overall, reviewText, count(*) AS copies
FROM review_records
GROUP BY reviewerID, asin, reviewerName, reviewText, summary, overall, vote, verified, reviewTime, unixReviewTime, style, image
HAVING count(*) > 1
