-- Full state of each run right after every saved partial iteration, with
-- the number of links that iteration set.
WITH s AS (
  SELECT * FROM saved_states
  QUALIFY row_number() OVER (PARTITION BY run_name, kind, step_time, iter, node_id ORDER BY written_at DESC) = 1
), g AS (SELECT * FROM s WHERE isfinite(k) AND k > 0 AND isfinite(theta) AND theta > 0),
pr AS (SELECT run_name, node_id, k, theta FROM g WHERE kind = 'prior'
       QUALIFY row_number() OVER (PARTITION BY run_name, node_id ORDER BY step_time DESC, iter DESC) = 1),
pa AS (SELECT run_name, step_time, iter, node_id, k, theta FROM g WHERE kind = 'partial'),
it AS (SELECT run_name, step_time, iter, count(*)::BIGINT AS n_changed FROM pa GROUP BY ALL),
la AS (
  SELECT it.run_name, it.step_time, it.iter, pa.node_id, pa.k, pa.theta
  FROM it JOIN pa ON pa.run_name = it.run_name
                 AND (pa.step_time < it.step_time OR (pa.step_time = it.step_time AND pa.iter <= it.iter))
  QUALIFY row_number() OVER (PARTITION BY it.run_name, it.step_time, it.iter, pa.node_id
                             ORDER BY pa.step_time DESC, pa.iter DESC) = 1
), u AS (
  SELECT run_name, step_time, iter, node_id, k, theta FROM la
  UNION ALL
  SELECT it.run_name, it.step_time, it.iter, pr.node_id, pr.k, pr.theta
  FROM it JOIN pr USING (run_name)
  WHERE NOT EXISTS (SELECT 1 FROM la WHERE la.run_name = it.run_name AND la.step_time = it.step_time
                    AND la.iter = it.iter AND la.node_id = pr.node_id)
)
SELECT u.*, it.n_changed FROM u JOIN it USING (run_name, step_time, iter)
