-- Slices that can hold records of each step's closed 40-minute window.
WITH st AS (
  SELECT CAST(i AS INTEGER) AS step, TIMESTAMP '2030-03-25 06:00:00' + to_minutes(CAST(20 * i AS BIGINT)) AS step_time
  FROM range(10) t(i)
), b AS (
  SELECT step, step_time, epoch_us(step_time - INTERVAL 40 MINUTE) AS lo_us, epoch_us(step_time) AS hi_us FROM st
), ab AS (
  SELECT step, step_time,
         CASE WHEN lo_us % 600000000 = 0 THEN lo_us // 600000000 - 1 ELSE lo_us // 600000000 END AS a0,
         hi_us // 600000000 AS a1
  FROM b
), x AS (SELECT step, step_time, unnest(range(a0, a1 + 1)) AS a FROM ab),
s AS (SELECT step, step_time, DATE '1970-01-01' + CAST(a // 144 AS INTEGER) AS date, CAST(a % 144 AS INTEGER) AS slice
      FROM x),
p AS (SELECT DISTINCT date, slice FROM slice_observations)
SELECT step, step_time, date, slice,
       EXISTS (SELECT 1 FROM p WHERE p.date = s.date AND p.slice = s.slice) AS present
FROM s
