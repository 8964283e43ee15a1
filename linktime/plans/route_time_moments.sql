-- Mean and sd of each distinct 1-to-6-link mask's travel time under the
-- link priors (0.7 length / speed limit, variance capped at 3600 s^2).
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
idx AS (SELECT *, (row_number() OVER (ORDER BY link_id) - 1)::BIGINT AS node FROM road_links),
m AS (SELECT node, 0.7 * length / speed_limit AS mean FROM idx
      WHERE length > 0 AND speed_limit > 0 AND isfinite(length) AND isfinite(speed_limit)),
pr AS (SELECT node, mean * mean / least(mean * mean, 3600.0) AS k, least(mean * mean, 3600.0) / mean AS theta FROM m),
d AS (SELECT nodes, weights, count(*)::BIGINT AS n_obs FROM v WHERE len(nodes) <= 6 GROUP BY nodes, weights),
e AS (SELECT nodes, weights, unnest(nodes) AS node, unnest(weights) AS wt FROM d),
a AS (
  SELECT e.nodes, e.weights, bool_and(pr.node IS NOT NULL) AS ok, sum(wt * pr.k * pr.theta) AS mean,
         sum(wt * wt * pr.k * pr.theta * pr.theta) AS variance
  FROM e LEFT JOIN pr ON pr.node = e.node GROUP BY e.nodes, e.weights
)
SELECT d.nodes, d.weights, d.n_obs, CASE WHEN a.ok THEN a.mean END AS mean,
       CASE WHEN a.ok THEN a.variance END AS variance, CASE WHEN a.ok THEN sqrt(a.variance) END AS sd,
       CASE WHEN a.ok THEN NULL ELSE 'missing_state' END AS error
FROM d JOIN a ON a.nodes = d.nodes AND a.weights = d.weights
