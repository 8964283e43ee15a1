-- Paths, travel seconds and tracks per vehicle and day, with the vehicle's
-- share of the day's distinct paths.
WITH p AS (SELECT DISTINCT path_id, vehicle_id, start_time, end_time FROM raw_paths),
pd AS (
  SELECT vehicle_id, CAST(start_time AS DATE) AS day, count(*)::BIGINT AS n_paths,
         coalesce(sum(CASE WHEN end_time > start_time
                           THEN (epoch_us(end_time) - epoch_us(start_time)) / 1e6 END), 0.0) AS travel_s
  FROM p GROUP BY ALL
),
td AS (SELECT vehicle_id, CAST(time AS DATE) AS day, count(DISTINCT track_id)::BIGINT AS n_tracks
       FROM track_pieces GROUP BY ALL),
tot AS (SELECT CAST(start_time AS DATE) AS day, count(*) AS n_all FROM p GROUP BY ALL)
SELECT vehicle_id, day, coalesce(pd.n_paths, 0)::BIGINT AS n_paths, coalesce(pd.travel_s, 0.0) AS travel_s,
       coalesce(td.n_tracks, 0)::BIGINT AS n_tracks,
       CASE WHEN coalesce(pd.n_paths, 0) = 0 THEN 0.0 ELSE pd.n_paths / tot.n_all END AS share_of_day
FROM pd FULL JOIN td USING (vehicle_id, day) LEFT JOIN tot USING (day)
