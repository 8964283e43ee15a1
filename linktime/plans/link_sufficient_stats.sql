-- Weighted sufficient sums of single-link times per step and link over the
-- decayed 40-minute windows of 80 weekly look-backs.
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
st AS (
  SELECT CAST(i AS INTEGER) AS step, CAST(j AS INTEGER) AS lookback,
         TIMESTAMP '2030-03-25 06:00:00' + to_minutes(CAST(20 * i AS BIGINT)) - to_days(CAST(7 * j AS INTEGER)) AS t
  FROM range(10) a(i), range(80) b(j)
), x AS (
  SELECT step, v.nodes[1] AS node, v.total / v.weights[1] AS x,
         0.99 * exp(-((epoch_us(t) - epoch_us(v.time)) / 1e6) / 1200.0) AS w
  FROM st JOIN v ON v.time >= st.t - INTERVAL 40 MINUTE AND v.time <= st.t
  WHERE len(v.nodes) = 1 AND v.total <= 600
)
SELECT step, node, sum(w) AS n, sum(w * x) / sum(w) AS mean, sum(w * ln(x)) / sum(w) AS meanlog,
       count(*)::BIGINT AS n_obs
FROM x GROUP BY step, node
