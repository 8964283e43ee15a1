-- Valid observations of at most six links with total up to 600 s.
WITH n AS (SELECT count(*) AS n FROM road_links),
d AS (SELECT DISTINCT * FROM slice_observations)
SELECT d.feed, d.nid, d.net_type, d.date, d.slice, d.time, d.nodes,
       coalesce(d.weights, list_transform(d.nodes, lambda x: 1.0::DOUBLE)) AS weights, d.total
FROM d, n
WHERE d.nodes IS NOT NULL AND len(d.nodes) > 0
  AND list_bool_and(list_transform(d.nodes, lambda x: x IS NOT NULL AND x >= 0 AND x < n.n))
  AND (d.weights IS NULL OR (len(d.weights) = len(d.nodes)
       AND list_bool_and(list_transform(d.weights, lambda w: w IS NOT NULL AND w > 0 AND w <= 1))))
  AND d.total IS NOT NULL AND isfinite(d.total) AND d.total > 0
  AND len(d.nodes) <= 6 AND d.total <= 600
