SELECT * FROM review_records
WHERE CAST(('0x' || substr(md5('42:' || concat_ws('|', coalesce(reviewerID, ''), coalesce(asin, ''), coalesce(CAST(unixReviewTime AS VARCHAR), ''))), 1, 8)) AS UBIGINT) / 4294967296.0 < 0.05
