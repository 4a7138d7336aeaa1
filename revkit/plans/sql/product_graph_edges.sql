WITH {products_cte}, {graph_cte}
SELECT src, dst FROM edges
