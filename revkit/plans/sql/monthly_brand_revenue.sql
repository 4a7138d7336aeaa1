WITH {history_cte},
sales AS (
  SELECT brand, date_trunc('month', make_timestamp(unixReviewTime * 1000000)) AS month,
         CAST(round({price_expr} * 1000000) AS HUGEINT) AS micro
  FROM review_records r JOIN history h USING (asin)
  WHERE unixReviewTime IS NOT NULL AND brand <> ''
    AND (valid_from IS NULL OR epoch_us(valid_from) <= unixReviewTime * 1000000)
    AND (valid_to IS NULL OR unixReviewTime * 1000000 < epoch_us(valid_to))
)
SELECT brand, CAST(month AS DATE) AS month, count(*) AS sales_volume,
       CASE WHEN count(micro) > 0 THEN CAST((2 * sum(micro) + 10000) // 20000 AS DOUBLE) / 100 END AS estimated_revenue
FROM sales GROUP BY ALL
