-- Full state of each run after every step with partial rows: the last
-- partial row at or before the step, else the prior.
WITH s AS (
  SELECT * FROM saved_states
  QUALIFY row_number() OVER (PARTITION BY run_name, kind, step_time, iter, node_id ORDER BY written_at DESC) = 1
), g AS (SELECT * FROM s WHERE isfinite(k) AND k > 0 AND isfinite(theta) AND theta > 0),
pr AS (SELECT run_name, node_id, k, theta FROM g WHERE kind = 'prior'
       QUALIFY row_number() OVER (PARTITION BY run_name, node_id ORDER BY step_time DESC, iter DESC) = 1),
pa AS (SELECT run_name, step_time, iter, node_id, k, theta FROM g WHERE kind = 'partial'),
st AS (SELECT DISTINCT run_name, step_time FROM pa),
la AS (
  SELECT st.run_name, st.step_time, pa.node_id, pa.k, pa.theta, pa.step_time AS last_update
  FROM st JOIN pa ON pa.run_name = st.run_name AND pa.step_time <= st.step_time
  QUALIFY row_number() OVER (PARTITION BY st.run_name, st.step_time, pa.node_id
                             ORDER BY pa.step_time DESC, pa.iter DESC) = 1
)
SELECT run_name, step_time, node_id, k, theta, last_update FROM la
UNION ALL
SELECT st.run_name, st.step_time, pr.node_id, pr.k, pr.theta, CAST(NULL AS TIMESTAMP) AS last_update
FROM st JOIN pr USING (run_name)
WHERE NOT EXISTS (SELECT 1 FROM la WHERE la.run_name = st.run_name AND la.step_time = st.step_time
                  AND la.node_id = pr.node_id)
