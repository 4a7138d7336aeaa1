WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY asin ORDER BY updated_at DESC, update_seq DESC) AS rn FROM catalog_updates
  ) WHERE rn = 1
)
SELECT asin, title, brand, main_cat, price, also_buy, CAST(NULL AS TIMESTAMP) AS updated_at
FROM product_records WHERE asin NOT IN (SELECT asin FROM latest)
UNION ALL
SELECT asin, title, brand, main_cat, price, also_buy, timezone('UTC', updated_at) AS updated_at FROM latest WHERE change = 'upsert'
