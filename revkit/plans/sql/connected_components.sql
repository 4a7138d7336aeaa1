WITH RECURSIVE {products_cte}, {graph_cte},
und AS (SELECT src AS a, dst AS b FROM edges UNION SELECT dst, src FROM edges),
reach(id, lab) AS (
  SELECT id, id FROM vertices
  UNION
  SELECT u.b, r.lab FROM reach r JOIN und u ON u.a = r.id
)
SELECT id, min(lab) AS component FROM reach GROUP BY id
