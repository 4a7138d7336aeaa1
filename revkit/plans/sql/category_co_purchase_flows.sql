WITH {products_cte}, {graph_cte}
SELECT s.main_cat AS src_cat, d.main_cat AS dst_cat, count(*) AS n_edges, count(DISTINCT e.src) AS n_src
FROM edges e LEFT JOIN vertices s ON e.src = s.id LEFT JOIN vertices d ON e.dst = d.id
GROUP BY 1, 2
