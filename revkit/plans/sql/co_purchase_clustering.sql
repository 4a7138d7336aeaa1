WITH {products_cte}, {graph_cte},
links AS (SELECT DISTINCT least(src, dst) AS u, greatest(src, dst) AS v FROM edges WHERE src <> dst),
near AS (SELECT u AS id, v AS other FROM links UNION ALL SELECT v, u FROM links),
n AS (SELECT id, count(*) AS n_neighbors FROM near GROUP BY id),
t AS (SELECT a.id, count(*) AS n_triangles FROM near a JOIN near b ON a.id = b.id AND a.other < b.other
      JOIN links l ON l.u = a.other AND l.v = b.other GROUP BY a.id)
SELECT v.id, coalesce(n_neighbors, 0) AS n_neighbors, coalesce(n_triangles, 0) AS n_triangles,
       CASE WHEN n_neighbors > 1 THEN coalesce(n_triangles, 0) / (n_neighbors * (n_neighbors - 1) / 2) END AS clustering
FROM vertices v LEFT JOIN n ON v.id = n.id LEFT JOIN t ON v.id = t.id
