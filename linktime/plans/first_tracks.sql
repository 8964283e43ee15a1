-- The first 20,000 tracks in id order with piece counts and time span.
WITH ids AS (SELECT DISTINCT track_id FROM track_pieces ORDER BY track_id LIMIT 20000),
p AS (SELECT DISTINCT ON (track_id, time) * FROM track_pieces WHERE track_id IN (SELECT track_id FROM ids))
SELECT track_id, min(vehicle_id) AS vehicle_id, count(*)::BIGINT AS n_pieces, min(time) AS first_time,
       max(time) AS last_time, (epoch_us(max(time)) - epoch_us(min(time))) / 1e6 AS duration_s
FROM p GROUP BY track_id
