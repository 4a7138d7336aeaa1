WITH {products_cte}, {graph_cte}
SELECT id, in_catalog, title, main_cat FROM vertices
