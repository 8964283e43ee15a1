-- One clean state per key: latest write wins, unusable states dropped.
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY run_name, kind, step_time, iter, node_id
                               ORDER BY written_at DESC, k DESC, theta DESC) AS rn,
         count(*) OVER (PARTITION BY run_name, kind, step_time, iter, node_id) AS n
  FROM saved_states
)
SELECT run_name, kind, step_time, iter, node_id, k, theta, written_at, n > 1 AS rewritten
FROM r
WHERE rn = 1 AND isfinite(k) AND k > 0 AND isfinite(theta) AND theta > 0
