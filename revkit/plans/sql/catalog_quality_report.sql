WITH c AS (
  SELECT
    count(*) FILTER (WHERE title IS NULL) AS null_title,
    count(*) FILTER (WHERE brand IS NULL OR regexp_replace(brand, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') = '') AS blank_brand,
    count(*) FILTER (WHERE brand IS NOT NULL AND brand <> regexp_replace(brand, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g')) AS padded_brand,
    count(*) FILTER (WHERE price IS NULL OR price = '') AS null_price,
    count(*) FILTER (WHERE price IS NOT NULL AND price <> '' AND NOT regexp_matches(price, '^\$?[0-9]+(\.[0-9]+)?$')) AS unreadable_price,
    count(*) FILTER (WHERE contains(main_cat, '<')) AS html_main_cat,
    count(*) FILTER (WHERE coalesce(list_contains(also_buy, asin), false)) AS self_also_buy,
    count(*) FILTER (WHERE len(also_buy) > len(list_distinct(also_buy)) + CASE WHEN len(list_filter(also_buy, lambda x: x IS NULL)) > 0 THEN 1 ELSE 0 END) AS repeated_also_buy,
    count(*) FILTER (WHERE also_buy IS NULL OR len(also_buy) = 0) AS empty_also_buy
  FROM product_records
), rep AS (
  SELECT coalesce(sum(n - 1), 0) AS repeated_asin FROM (SELECT count(*) AS n FROM product_records GROUP BY asin)
)
SELECT 'repeated_asin' AS "check", CAST(repeated_asin AS BIGINT) AS n_rows FROM rep UNION ALL
SELECT 'null_title', null_title FROM c UNION ALL
SELECT 'blank_brand', blank_brand FROM c UNION ALL
SELECT 'padded_brand', padded_brand FROM c UNION ALL
SELECT 'null_price', null_price FROM c UNION ALL
SELECT 'unreadable_price', unreadable_price FROM c UNION ALL
SELECT 'html_main_cat', html_main_cat FROM c UNION ALL
SELECT 'self_also_buy', self_also_buy FROM c UNION ALL
SELECT 'repeated_also_buy', repeated_also_buy FROM c UNION ALL
SELECT 'empty_also_buy', empty_also_buy FROM c
