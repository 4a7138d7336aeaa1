WITH spellings AS (
  SELECT brand, trim(brand, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS spelling, count(*) AS n_listings
  FROM product_records WHERE brand IS NOT NULL GROUP BY ALL
),
ranked AS (
  SELECT lower(spelling) AS same, spelling, row_number() OVER (PARTITION BY lower(spelling) ORDER BY sum(n_listings) DESC, spelling) AS place
  FROM spellings WHERE spelling <> '' GROUP BY spelling
)
SELECT brand, r.spelling AS brand_name, n_listings
FROM spellings s JOIN ranked r ON lower(s.spelling) = same AND place = 1
