-- Restart point of run sliding_3h_80d: per step, the state after its
-- leading saved iterations (5 per step) and the first missing iteration.
WITH s AS (
  SELECT * FROM saved_states WHERE run_name = 'sliding_3h_80d'
  QUALIFY row_number() OVER (PARTITION BY kind, step_time, iter, node_id ORDER BY written_at DESC) = 1
), g AS (SELECT * FROM s WHERE k > 0 AND NOT isnan(theta)),
pr AS (SELECT node_id, k, theta FROM g WHERE kind = 'prior'),
its AS (SELECT DISTINCT step_time, iter FROM saved_states WHERE run_name = 'sliding_3h_80d' AND kind = 'partial'),
st AS (
  SELECT d.step_time, coalesce(min(c.i) FILTER (WHERE its.iter IS NULL), 5)::INTEGER AS r
  FROM (SELECT DISTINCT step_time FROM its) d CROSS JOIN range(5) c(i)
  LEFT JOIN its ON its.step_time = d.step_time AND its.iter = c.i
  GROUP BY d.step_time
), lead AS (
  SELECT g.step_time, g.iter, g.node_id, g.k, g.theta FROM g JOIN st USING (step_time)
  WHERE g.kind = 'partial' AND g.iter < st.r AND g.node_id IN (SELECT node_id FROM pr)
), la AS (
  SELECT st.step_time, lead.node_id, lead.k, lead.theta
  FROM st JOIN lead ON lead.step_time <= st.step_time
  QUALIFY row_number() OVER (PARTITION BY st.step_time, lead.node_id ORDER BY lead.step_time DESC, lead.iter DESC) = 1
)
SELECT st.step_time, pr.node_id, coalesce(la.k, pr.k) AS k, coalesce(la.theta, pr.theta) AS theta, st.r AS start_iter
FROM st CROSS JOIN pr LEFT JOIN la ON la.step_time = st.step_time AND la.node_id = pr.node_id
