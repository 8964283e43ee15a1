-- Links whose observations took at least 1.5 times as long, against what the
-- priors expect, as in the same hour of the day before.  Observations filed more
-- than 3 hours late don't count.
WITH n AS (SELECT count(*) AS n FROM road_links),
p AS (SELECT row_number() OVER (ORDER BY link_id) - 1 AS node, 0.7 * length / speed_limit AS mean,
             coalesce(isfinite(length) AND length > 0 AND isfinite(speed_limit) AND speed_limit > 0, false) AS ok
      FROM road_links),
o AS (SELECT DISTINCT * FROM slice_observations),
v AS (
  SELECT row_number() OVER () AS oid, o.time, o.nodes, o.total,
         coalesce(o.weights, list_transform(o.nodes, lambda x: 1.0::DOUBLE)) AS weights
  FROM o, n
  WHERE len(o.nodes) > 0
    AND list_bool_and(list_transform(o.nodes, lambda x: coalesce(x >= 0 AND x < n.n, false)))
    AND (o.weights IS NULL OR (len(o.weights) = len(o.nodes)
         AND list_bool_and(list_transform(o.weights, lambda x: coalesce(x > 0 AND x <= 1, false)))))
    AND isfinite(o.total) AND o.total > 0
    AND CAST(o.date AS TIMESTAMP) + to_minutes(CAST(10 * o.slice AS BIGINT)) <= o.time + INTERVAL 3 HOUR
),
m AS (SELECT oid, time, total, unnest(nodes) AS node, unnest(weights) AS w FROM v),
x AS (SELECT oid, sum(w * mean) AS expected FROM m JOIN p USING (node) GROUP BY oid HAVING bool_and(ok)),
d AS (SELECT node, date_trunc('hour', time) AS hour, count(*) AS n_obs, sum(total) / sum(expected) AS delay
      FROM (SELECT DISTINCT oid, time, total, node FROM m) JOIN x USING (oid) GROUP BY ALL)
SELECT a.node, a.hour, a.n_obs, b.n_obs AS n_before, a.delay, b.delay AS delay_before, a.delay / b.delay AS ratio
FROM d a JOIN d b ON a.node = b.node AND a.hour = b.hour + INTERVAL 1 DAY
WHERE a.delay / b.delay >= 1.5
