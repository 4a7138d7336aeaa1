WITH pairs AS (SELECT DISTINCT reviewerID AS user_id, reviewerName AS name FROM review_records WHERE reviewerName IS NOT NULL)
SELECT user_id, CAST(count(*) AS INTEGER) AS n_names, list_sort(list(name)) AS names
FROM pairs GROUP BY user_id HAVING count(*) >= 2
