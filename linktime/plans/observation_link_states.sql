-- Valid observations of 2030-03-25 with the prior state of each mask link
-- of run sliding_3h_80d, aligned with the mask.
WITH n AS (SELECT count(*) AS n FROM road_links),
o AS (SELECT DISTINCT * FROM slice_observations),
v AS (
  SELECT o.time, o.nodes, coalesce(o.weights, list_transform(o.nodes, lambda x: 1.0::DOUBLE)) AS weights, o.total
  FROM o, n
  WHERE len(o.nodes) > 0
    AND list_bool_and(list_transform(o.nodes, lambda x: coalesce(x >= 0 AND x < n.n, false)))
    AND (o.weights IS NULL OR (len(o.weights) = len(o.nodes)
         AND list_bool_and(list_transform(o.weights, lambda x: coalesce(x > 0 AND x <= 1, false)))))
    AND isfinite(o.total) AND o.total > 0
),
ps AS (
  SELECT node_id, k, theta FROM saved_states WHERE run_name = 'sliding_3h_80d' AND kind = 'prior'
  QUALIFY row_number() OVER (PARTITION BY node_id ORDER BY written_at DESC) = 1
), p AS (SELECT * FROM ps WHERE k > 0 AND NOT isnan(theta)),
d AS (SELECT row_number() OVER () AS oid, * FROM v WHERE CAST(time AS DATE) = DATE '2030-03-25'),
e AS (SELECT oid, unnest(nodes) AS node, unnest(weights) AS wt, unnest(generate_series(1, len(nodes))) AS pos FROM d),
a AS (
  SELECT e.oid, bool_and(p.node_id IS NOT NULL) AS ok, list(p.k ORDER BY e.pos) AS ks,
         list(p.theta ORDER BY e.pos) AS thetas, sum(e.wt * p.k * p.theta) AS mean_sum
  FROM e LEFT JOIN p ON p.node_id = e.node GROUP BY e.oid
)
SELECT d.time, d.nodes, d.weights, d.total, CASE WHEN a.ok THEN a.ks END AS ks,
       CASE WHEN a.ok THEN a.thetas END AS thetas, CASE WHEN a.ok THEN a.mean_sum END AS mean_sum,
       CASE WHEN a.ok THEN NULL ELSE 'missing_state' END AS error
FROM d JOIN a USING (oid)
