-- Log density of each valid single-link observation under its link prior.
WITH n AS (SELECT count(*) AS n FROM road_links),
idx AS (SELECT *, (row_number() OVER (ORDER BY link_id) - 1)::BIGINT AS node FROM road_links),
pr AS (
  SELECT node, 0.7 * length / speed_limit AS mean FROM idx
  WHERE length > 0 AND speed_limit > 0 AND isfinite(length) AND isfinite(speed_limit)
), p AS (
  SELECT node, mean * mean / least(mean * mean, 3600.0) AS k0, least(mean * mean, 3600.0) / mean AS theta0 FROM pr
),
d AS (SELECT DISTINCT * FROM slice_observations),
v AS (
  SELECT d.time, d.nodes[1] AS node, d.total / coalesce(d.weights[1], 1.0) AS x
  FROM d, n
  WHERE len(d.nodes) = 1 AND d.nodes[1] IS NOT NULL AND d.nodes[1] >= 0 AND d.nodes[1] < n.n
    AND (d.weights IS NULL OR (len(d.weights) = 1 AND d.weights[1] > 0 AND d.weights[1] <= 1))
    AND d.total IS NOT NULL AND isfinite(d.total) AND d.total > 0
)
SELECT v.time, v.node, v.x,
       (p.k0 - 1) * ln(v.x) - v.x / p.theta0 - lgamma(p.k0) - p.k0 * ln(p.theta0) AS loglik,
       NOT isfinite((p.k0 - 1) * ln(v.x) - v.x / p.theta0 - lgamma(p.k0) - p.k0 * ln(p.theta0)) AS flag
FROM v JOIN p USING (node)
