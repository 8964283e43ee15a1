-- Per run, step and iteration r >= 1: links that moved by more than 1 %.
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY run_name, kind, step_time, iter, node_id
                               ORDER BY written_at DESC, k DESC, theta DESC) AS rn
  FROM saved_states
), c AS (
  SELECT * FROM r WHERE rn = 1 AND isfinite(k) AND k > 0 AND isfinite(theta) AND theta > 0 AND kind = 'partial'
), its AS (SELECT DISTINCT run_name, step_time, iter FROM c),
pairs AS (
  SELECT a.run_name, a.step_time, a.iter FROM its a JOIN its b
  ON a.run_name = b.run_name AND a.step_time = b.step_time AND b.iter = a.iter - 1
), both_ AS (
  SELECT a.run_name, a.step_time, a.iter, a.k, a.theta, b.k AS pk, b.theta AS pt
  FROM c a JOIN c b ON a.run_name = b.run_name AND a.step_time = b.step_time AND b.iter = a.iter - 1
   AND a.node_id = b.node_id
)
SELECT p.run_name, p.step_time, p.iter,
       count(b.k)::BIGINT AS n_common,
       coalesce(sum(CASE WHEN abs(b.k - b.pk) <= 0.01 * abs(b.pk) AND abs(b.theta - b.pt) <= 0.01 * abs(b.pt)
                         THEN 0 ELSE 1 END) FILTER (WHERE b.k IS NOT NULL), 0)::BIGINT AS n_changed,
       max(abs(b.k - b.pk) / abs(b.pk)) AS max_rel_k
FROM pairs p LEFT JOIN both_ b ON p.run_name = b.run_name AND p.step_time = b.step_time AND p.iter = b.iter
GROUP BY ALL
