-- Distinct stored rows with their first failing check; a null weight list
-- is filled with 1.0 per node.
WITH n AS (SELECT count(*) AS n FROM road_links),
o AS (SELECT DISTINCT * FROM slice_observations)
SELECT feed, nid, net_type, date, slice, time, nodes,
       CASE WHEN weights IS NULL AND nodes IS NOT NULL THEN list_transform(nodes, lambda x: 1.0::DOUBLE)
            ELSE weights END AS weights,
       total,
       CASE WHEN nodes IS NULL OR len(nodes) = 0 THEN 'empty_mask'
            WHEN NOT list_bool_and(list_transform(nodes, lambda x: coalesce(x >= 0 AND x < n.n, false))) THEN 'unknown_node'
            WHEN weights IS NOT NULL AND len(weights) <> len(nodes) THEN 'weight_length'
            WHEN weights IS NOT NULL
                 AND NOT list_bool_and(list_transform(weights, lambda x: coalesce(x > 0 AND x <= 1, false))) THEN 'bad_weight'
            WHEN total IS NULL OR NOT isfinite(total) OR total <= 0 THEN 'bad_total'
       END AS error
FROM o, n
