-- Travel time, start slice and status per delivered path.
WITH p AS (SELECT DISTINCT ON (path_id) * FROM raw_paths),
t AS (
  SELECT path_id, start_time,
         epoch_us(end_time) / 1e6 - epoch_us(start_time) / 1e6 AS tt0,
         (epoch_us(end_time) - epoch_us(start_time)) / 1e6 AS travel_time,
         CAST(floor((hour(start_time) * 3600 + minute(start_time) * 60 + floor(second(start_time))) / 600) AS INTEGER) AS start_slice,
         end_time
  FROM p
)
SELECT path_id, start_time, travel_time, start_slice,
       CASE WHEN end_time IS NULL THEN 'missing_end' WHEN travel_time <= 0 THEN 'non_positive'
            WHEN travel_time > 600 THEN 'long' ELSE 'ok' END AS status
FROM t
