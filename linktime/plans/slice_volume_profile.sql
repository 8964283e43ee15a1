-- Observation volume by feed, weekday and event slice.
WITH d AS (SELECT DISTINCT * FROM slice_observations),
e AS (
  SELECT feed, CAST(time AS DATE) AS day, isodow(time) AS weekday,
         CAST(floor((hour(time) * 3600 + minute(time) * 60 + floor(second(time))) / 600) AS INTEGER) AS slice,
         total
  FROM d
)
SELECT feed, CAST(weekday AS INTEGER) AS weekday, slice, count(*)::BIGINT AS n_rows,
       count(DISTINCT day)::BIGINT AS n_dates, count(*) / count(DISTINCT day) AS avg_per_date,
       avg(total) FILTER (WHERE total > 0) AS mean_total
FROM e GROUP BY ALL
