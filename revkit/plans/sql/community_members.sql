WITH {products_cte}, {graph_cte},
w AS (SELECT src, dst, count(*) AS mult FROM edges GROUP BY src, dst),
l0 AS (SELECT id, id AS label FROM vertices),
v1 AS (
  SELECT w.src AS id, l.label AS lab, w.mult FROM w JOIN l0 l ON w.dst = l.id
  UNION ALL
  SELECT w.dst AS id, l.label AS lab, w.mult FROM w JOIN l0 l ON w.src = l.id
),
b1 AS (
  SELECT id, lab FROM (
    SELECT id, lab, row_number() OVER (PARTITION BY id ORDER BY sum(mult) DESC, lab) AS rn FROM v1 GROUP BY id, lab
  ) WHERE rn = 1
),
l1 AS (SELECT p.id, coalesce(b.lab, p.label) AS label FROM l0 p LEFT JOIN b1 b ON p.id = b.id),
v2 AS (
  SELECT w.src AS id, l.label AS lab, w.mult FROM w JOIN l1 l ON w.dst = l.id
  UNION ALL
  SELECT w.dst AS id, l.label AS lab, w.mult FROM w JOIN l1 l ON w.src = l.id
),
b2 AS (
  SELECT id, lab FROM (
    SELECT id, lab, row_number() OVER (PARTITION BY id ORDER BY sum(mult) DESC, lab) AS rn FROM v2 GROUP BY id, lab
  ) WHERE rn = 1
),
l2 AS (SELECT p.id, coalesce(b.lab, p.label) AS label FROM l1 p LEFT JOIN b2 b ON p.id = b.id),
v3 AS (
  SELECT w.src AS id, l.label AS lab, w.mult FROM w JOIN l2 l ON w.dst = l.id
  UNION ALL
  SELECT w.dst AS id, l.label AS lab, w.mult FROM w JOIN l2 l ON w.src = l.id
),
b3 AS (
  SELECT id, lab FROM (
    SELECT id, lab, row_number() OVER (PARTITION BY id ORDER BY sum(mult) DESC, lab) AS rn FROM v3 GROUP BY id, lab
  ) WHERE rn = 1
),
l3 AS (SELECT p.id, coalesce(b.lab, p.label) AS label FROM l2 p LEFT JOIN b3 b ON p.id = b.id),
v4 AS (
  SELECT w.src AS id, l.label AS lab, w.mult FROM w JOIN l3 l ON w.dst = l.id
  UNION ALL
  SELECT w.dst AS id, l.label AS lab, w.mult FROM w JOIN l3 l ON w.src = l.id
),
b4 AS (
  SELECT id, lab FROM (
    SELECT id, lab, row_number() OVER (PARTITION BY id ORDER BY sum(mult) DESC, lab) AS rn FROM v4 GROUP BY id, lab
  ) WHERE rn = 1
),
l4 AS (SELECT p.id, coalesce(b.lab, p.label) AS label FROM l3 p LEFT JOIN b4 b ON p.id = b.id),
v5 AS (
  SELECT w.src AS id, l.label AS lab, w.mult FROM w JOIN l4 l ON w.dst = l.id
  UNION ALL
  SELECT w.dst AS id, l.label AS lab, w.mult FROM w JOIN l4 l ON w.src = l.id
),
b5 AS (
  SELECT id, lab FROM (
    SELECT id, lab, row_number() OVER (PARTITION BY id ORDER BY sum(mult) DESC, lab) AS rn FROM v5 GROUP BY id, lab
  ) WHERE rn = 1
),
l5 AS (SELECT p.id, coalesce(b.lab, p.label) AS label FROM l4 p LEFT JOIN b5 b ON p.id = b.id),
sizes AS (SELECT l.label AS community, count(*) AS size FROM l5 l JOIN vertices v ON l.id = v.id WHERE v.in_catalog GROUP BY l.label),
top AS (SELECT CAST(row_number() OVER (ORDER BY size DESC, community) AS INTEGER) AS position, community FROM sizes ORDER BY size DESC, community LIMIT 3),
members AS (
  SELECT t.position, t.community, v.id, v.title,
         CAST(row_number() OVER (PARTITION BY t.community ORDER BY v.id) AS INTEGER) AS member_position
  FROM l5 l JOIN vertices v ON l.id = v.id AND v.in_catalog JOIN top t ON l.label = t.community
)
SELECT position, community, member_position, id AS product_id, title FROM members WHERE member_position <= 10
