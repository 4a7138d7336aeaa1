WITH RECURSIVE {products_cte}, {graph_cte},
und AS (SELECT src AS a, dst AS b FROM edges UNION SELECT dst, src FROM edges),
reach(id, lab) AS (
  SELECT id, id FROM vertices
  UNION
  SELECT u.b, r.lab FROM reach r JOIN und u ON u.a = r.id
),
comp AS (SELECT id, min(lab) AS component FROM reach GROUP BY id),
sizes AS (SELECT component, count(*) AS size FROM comp GROUP BY component),
top AS (SELECT component, size FROM sizes ORDER BY size DESC, component LIMIT 1)
SELECT (SELECT count(*) FROM vertices) AS n_vertices,
       (SELECT count(*) FILTER (WHERE in_catalog) FROM vertices) AS n_catalog,
       (SELECT count(*) FROM sizes) AS n_components,
       (SELECT size FROM top) AS largest_size,
       (SELECT component FROM top) AS largest_component
