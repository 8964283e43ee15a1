-- Rows and decayed weight each 5-second batch holds over its two day
-- look-backs; every batch appears.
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
bt AS (SELECT CAST(b AS INTEGER) AS batch, TIMESTAMP '2030-03-25 11:30:00' + to_seconds(CAST(5 * b AS BIGINT)) AS batch_time
       FROM range(100) a(b)),
h AS (
  SELECT bt.batch, pow(0.9, j) * exp(-((epoch_us(bt.batch_time - to_days(CAST(j AS INTEGER))) - epoch_us(v.time)) / 1e6) / 3600.0) AS w
  FROM bt, range(2) c(j), v
  WHERE len(v.nodes) BETWEEN 2 AND 5
    AND v.time >= bt.batch_time - to_days(CAST(j AS INTEGER)) - INTERVAL 21 MINUTE
    AND v.time <= bt.batch_time - to_days(CAST(j AS INTEGER))
)
SELECT bt.batch, bt.batch_time, count(h.w)::BIGINT AS n_obs, coalesce(sum(h.w), 0.0) AS weight_sum
FROM bt LEFT JOIN h USING (batch) GROUP BY bt.batch, bt.batch_time
