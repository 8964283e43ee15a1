-- Paths read as plain observations: first candidate route, unit weights,
-- whole path duration; unknown links leave the mask null.
WITH l AS (SELECT link_id, row_number() OVER (ORDER BY link_id) - 1 AS node, length FROM road_links),
p AS (SELECT DISTINCT ON (path_id) * FROM raw_paths),
q AS (SELECT * FROM p WHERE end_time IS NOT NULL AND len(routes) >= 1),
e AS (SELECT path_id, unnest(routes[1].links) AS link_id, unnest(generate_series(1, len(routes[1].links))) AS pos FROM q),
a AS (SELECT e.path_id, bool_and(l.node IS NOT NULL) AS known, list(l.node ORDER BY e.pos) AS nodes
      FROM e LEFT JOIN l USING (link_id) GROUP BY e.path_id)
SELECT q.path_id, q.start_time AS time,
       CASE WHEN coalesce(a.known, true) THEN coalesce(a.nodes, []) END AS nodes,
       CASE WHEN coalesce(a.known, true) THEN list_transform(coalesce(a.nodes, []), lambda x: 1.0::DOUBLE) END AS weights,
       (epoch_us(q.end_time) - epoch_us(q.start_time)) / 1e6 AS total,
       CASE WHEN NOT coalesce(a.known, true) THEN 'unknown_link' END AS error
FROM q LEFT JOIN a USING (path_id)
