-- The first iteration's changed states merged over the run's prior.
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY run_name, kind, step_time, iter, node_id
                               ORDER BY written_at DESC, k DESC, theta DESC) AS rn
  FROM saved_states WHERE run_name = 'sliding_3h_80d'
), c AS (
  SELECT * FROM r WHERE rn = 1 AND isfinite(k) AND k > 0 AND isfinite(theta) AND theta > 0
), old AS (SELECT node_id, k, theta FROM c WHERE kind = 'prior'),
new AS (
  SELECT node_id, k, theta FROM c
  WHERE kind = 'partial' AND iter = 0 AND step_time = (SELECT min(step_time) FROM c WHERE kind = 'partial')
)
SELECT coalesce(n.node_id, o.node_id) AS node_id, coalesce(n.k, o.k) AS k, coalesce(n.theta, o.theta) AS theta,
       CASE WHEN n.node_id IS NOT NULL THEN 'new' ELSE 'old' END AS source
FROM old o FULL OUTER JOIN new n ON o.node_id = n.node_id
