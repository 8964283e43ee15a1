-- Per link and hour: distinct paths, vehicles and the busiest vehicle's share.
WITH p AS (SELECT DISTINCT ON (path_id) * FROM raw_paths WHERE routes IS NOT NULL AND len(routes) >= 1),
l AS (SELECT DISTINCT path_id, vehicle_id, hour(start_time) AS hour, unnest(routes[1].links) AS link_id FROM p),
v AS (SELECT link_id, hour, vehicle_id, count(*) AS c FROM l GROUP BY ALL)
SELECT v.link_id, CAST(v.hour AS INTEGER) AS hour, (r.link_id IS NOT NULL) AS known,
       sum(c)::BIGINT AS n_paths, count(*)::BIGINT AS n_vehicles, max(c) / sum(c) AS top_vehicle_share
FROM v LEFT JOIN road_links r ON r.link_id = v.link_id
GROUP BY v.link_id, v.hour, r.link_id
