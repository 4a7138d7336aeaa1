WITH RECURSIVE {products_cte}, {graph_cte},
deg AS (SELECT src, count(*) AS out_degree FROM edges GROUP BY src),
w AS (SELECT e.src, e.dst, count(*) / any_value(d.out_degree) AS share FROM edges e JOIN deg d ON e.src = d.src GROUP BY e.src, e.dst),
d(round, id, delta) AS (
  SELECT 0, id, 0.15::DOUBLE FROM vertices
  UNION ALL
  SELECT any_value(d.round) + 1, w.dst, 0.85 * sum(d.delta * w.share)
  FROM d JOIN w ON d.id = w.src WHERE d.delta > 0.001 GROUP BY w.dst
),
raw AS (SELECT id, sum(delta) AS rank FROM d GROUP BY id),
ranks AS (SELECT id, rank * (SELECT count(*) FROM raw) / (SELECT sum(rank) FROM raw) AS rank FROM raw)
SELECT id, rank FROM ranks
