SELECT DISTINCT reviewerID AS user_id, reviewerName AS user_name FROM review_records
