-- Each valid distinct observation in its own 10-minute batch and the next
-- two, weighted 1.0, 0.5 and 0.25 by batch age.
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
b AS (SELECT *, (epoch_us(time) - epoch_us(TIMESTAMP '2030-03-04 00:00:00')) // 600000000 AS batch FROM v),
a AS (SELECT * FROM (VALUES (0, 1.0), (1, 0.5), (2, 0.25)) t(age, aw))
SELECT CAST(batch + age AS BIGINT) AS out_batch,
       TIMESTAMP '2030-03-04 00:00:00' + to_minutes(CAST(10 * (batch + age) AS BIGINT)) AS out_start,
       CAST(age AS INTEGER) AS age, time, nodes, weights, total, CAST(aw AS DOUBLE) AS w
FROM b, a
