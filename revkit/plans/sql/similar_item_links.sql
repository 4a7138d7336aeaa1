WITH m AS (
  SELECT asin, unnest(regexp_extract_all(similar_item, 'B0[0-9A-Z]{8}')) AS similar_asin,
         unnest(range(1, len(regexp_extract_all(similar_item, 'B0[0-9A-Z]{8}')) + 1)) AS position
  FROM product_records WHERE similar_item IS NOT NULL
)
SELECT asin, CAST(position AS INTEGER) AS position, similar_asin,
       similar_asin IN (SELECT asin FROM product_records WHERE asin IS NOT NULL) AS in_catalog
FROM m
