-- Observations in every step window (closed both ends) with decay weight.
WITH n AS (SELECT count(*) AS n FROM road_links),
d AS (SELECT DISTINCT * FROM slice_observations),
v AS (
  SELECT d.time, d.nodes, coalesce(d.weights, list_transform(d.nodes, lambda x: 1.0::DOUBLE)) AS weights, d.total
  FROM d, n
  WHERE d.nodes IS NOT NULL AND len(d.nodes) > 0
    AND list_bool_and(list_transform(d.nodes, lambda x: x IS NOT NULL AND x >= 0 AND x < n.n))
    AND (d.weights IS NULL OR (len(d.weights) = len(d.nodes)
         AND list_bool_and(list_transform(d.weights, lambda w: w IS NOT NULL AND w > 0 AND w <= 1))))
    AND d.total IS NOT NULL AND isfinite(d.total) AND d.total > 0
), s AS (
  SELECT CAST(i AS INTEGER) AS step, TIMESTAMP '2030-03-25 06:00:00' + to_minutes(CAST(20 * i AS BIGINT)) AS step_time
  FROM range(10) t(i)
)
SELECT s.step, s.step_time, v.time, v.nodes, v.weights, v.total,
       exp(-((epoch_us(s.step_time) - epoch_us(v.time)) / 1e6) / 1200.0) AS w
FROM s JOIN v ON v.time >= s.step_time - INTERVAL 40 MINUTE AND v.time <= s.step_time
