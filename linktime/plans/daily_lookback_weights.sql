-- Valid distinct 2-to-5-link observations in each 5-second batch's
-- 21-minute window at the batch time and one day earlier.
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
bt AS (
  SELECT CAST(b AS INTEGER) AS batch, CAST(i AS INTEGER) AS lookback,
         TIMESTAMP '2030-03-25 11:30:00' + to_seconds(CAST(5 * b AS BIGINT)) AS batch_time,
         TIMESTAMP '2030-03-25 11:30:00' + to_seconds(CAST(5 * b AS BIGINT)) - to_days(CAST(i AS INTEGER)) AS t
  FROM range(100) a(b), range(2) c(i)
)
SELECT batch, lookback, batch_time, v.time, nodes, weights, total,
       pow(0.9, lookback) * exp(-((epoch_us(t) - epoch_us(v.time)) / 1e6) / 3600.0) AS w
FROM bt JOIN v ON v.time >= bt.t - INTERVAL 21 MINUTE AND v.time <= bt.t
WHERE len(nodes) BETWEEN 2 AND 5
