WITH {reviews_cte}, {products_cte}
SELECT p.main_cat,
       count(*) FILTER (WHERE r.verified) AS n_verified,
       count(*) FILTER (WHERE NOT r.verified) AS n_unverified,
       avg(r.rating) FILTER (WHERE r.verified) AS avg_rating_verified,
       avg(r.rating) FILTER (WHERE NOT r.verified) AS avg_rating_unverified,
       avg(r.rating) FILTER (WHERE r.verified) - avg(r.rating) FILTER (WHERE NOT r.verified) AS gap
FROM reviews r JOIN products p ON r.product_id = p.product_id
GROUP BY p.main_cat
