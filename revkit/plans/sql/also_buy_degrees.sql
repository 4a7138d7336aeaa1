WITH {products_cte}, {graph_cte},
o AS (SELECT src AS id, count(*) AS out_degree, count(DISTINCT dst) AS distinct_out FROM edges GROUP BY src),
i AS (SELECT dst AS id, count(*) AS in_degree, count(DISTINCT src) AS distinct_in FROM edges GROUP BY dst)
SELECT v.id, coalesce(o.out_degree, 0) AS out_degree, coalesce(i.in_degree, 0) AS in_degree,
       coalesce(o.distinct_out, 0) AS distinct_out, coalesce(i.distinct_in, 0) AS distinct_in
FROM vertices v LEFT JOIN o ON v.id = o.id LEFT JOIN i ON v.id = i.id
