-- Mean, variance, sd, expected log and doubled-scale mean of every saved
-- Gamma state; all null when k or theta is not finite and positive.
-- digamma(k) = digamma(k + 10) - sum_{i<10} 1/(k + i), with the asymptotic
-- series at k + 10.
WITH s AS (
  SELECT *, isfinite(k) AND isfinite(theta) AND k > 0 AND theta > 0 AS usable FROM saved_states
), d AS (
  SELECT *,
    CASE WHEN usable THEN
      ln(k + 10) - 1 / (2 * (k + 10)) - 1 / (12 * pow(k + 10, 2)) + 1 / (120 * pow(k + 10, 4))
      - 1 / (252 * pow(k + 10, 6)) + 1 / (240 * pow(k + 10, 8)) - 5 / (660 * pow(k + 10, 10))
      + 691 / (32760 * pow(k + 10, 12)) - 1 / (12 * pow(k + 10, 14))
      - (1 / k + 1 / (k + 1) + 1 / (k + 2) + 1 / (k + 3) + 1 / (k + 4) + 1 / (k + 5) + 1 / (k + 6)
         + 1 / (k + 7) + 1 / (k + 8) + 1 / (k + 9))
    END AS digamma_k
  FROM s
)
SELECT run_name, kind, step_time, iter, node_id, written_at, usable,
       CASE WHEN usable THEN k * theta END AS mean,
       CASE WHEN usable THEN k * theta * theta END AS variance,
       CASE WHEN usable THEN sqrt(k * theta * theta) END AS sd,
       CASE WHEN usable THEN digamma_k + ln(theta) END AS mean_log,
       CASE WHEN usable THEN 2 * k * theta END AS scaled_mean_2
FROM d
