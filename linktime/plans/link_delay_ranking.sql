-- The 100 links whose latest learned mean is slowest relative to free flow.
WITH s AS (
  SELECT * FROM saved_states
  QUALIFY row_number() OVER (PARTITION BY run_name, kind, step_time, iter, node_id ORDER BY written_at DESC) = 1
), g AS (
  SELECT * FROM s
  WHERE run_name = 'sliding_3h_80d' AND isfinite(k) AND isfinite(theta) AND k > 0 AND theta > 0
), latest AS (
  SELECT node_id, k, theta FROM g
  QUALIFY row_number() OVER (PARTITION BY node_id
                             ORDER BY (kind = 'partial') DESC, step_time DESC, iter DESC) = 1
), l AS (
  SELECT row_number() OVER (ORDER BY link_id) - 1 AS node, link_id, length, speed_limit FROM road_links
), j AS (
  SELECT node_id, link_id, k * theta AS mean, length / speed_limit AS free_flow,
         k * theta / (length / speed_limit) AS ratio
  FROM latest JOIN l ON l.node = latest.node_id
  WHERE length > 0 AND speed_limit > 0
)
SELECT CAST(row_number() OVER (ORDER BY ratio DESC, node_id) AS INTEGER) AS rank, node_id, link_id, mean,
       free_flow, ratio
FROM j
QUALIFY rank <= 100
