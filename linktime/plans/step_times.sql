-- Step grid over three dates with the distinct observations in each window.
WITH d AS (SELECT DISTINCT * FROM slice_observations),
g AS (
  SELECT CAST(DATE '2030-03-25' + CAST(di AS INTEGER) AS DATE) AS date, CAST(i AS INTEGER) AS step
  FROM range(3) a(di), range(10) b(i)
), s AS (
  SELECT date, step, CAST(date AS TIMESTAMP) + INTERVAL 6 HOUR + to_minutes(CAST(20 * step AS BIGINT)) AS step_time FROM g
)
SELECT s.date, s.step, s.step_time,
       (SELECT count(*) FROM d WHERE d.time >= s.step_time - INTERVAL 40 MINUTE AND d.time <= s.step_time)::BIGINT AS n_obs
FROM s
