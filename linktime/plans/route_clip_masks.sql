-- Unweighted masks from clipping partly travelled end links by offset
-- thresholds; ambiguous clips are rejected.
WITH l AS (SELECT link_id, row_number() OVER (ORDER BY link_id) - 1 AS node, length FROM road_links),
p AS (SELECT DISTINCT ON (path_id) * FROM raw_paths),
r AS (
  SELECT path_id, coalesce(len(routes) = 1 AND len(routes[1].links) > 0, false) AS single,
         routes[1].links AS links,
         struct_extract(routes[1].spots[1], 'offset') AS o1,
         struct_extract(routes[1].spots[len(routes[1].spots)], 'offset') AS o2
  FROM p
), e AS (
  SELECT path_id, unnest(links) AS link_id, unnest(generate_series(1, len(links))) AS pos FROM r WHERE single
), a AS (
  SELECT e.path_id, bool_and(l.node IS NOT NULL) AS known, list(l.node ORDER BY e.pos) AS nodes,
         list(l.length ORDER BY e.pos) AS lens
  FROM e LEFT JOIN l USING (link_id) GROUP BY e.path_id
), s AS (
  SELECT r.path_id, r.o1, r.o2, a.nodes, a.lens,
         r.single AND coalesce(a.known, false) AND r.o1 IS NOT NULL AND r.o2 IS NOT NULL AS valid,
         CASE WHEN r.o1 <= greatest(20, 0.3 * a.lens[1]) THEN 'keep'
              WHEN r.o1 >= least(0.7 * a.lens[1], a.lens[1] - 20) THEN
                CASE WHEN len(a.nodes) = 1 THEN 'reject' ELSE 'drop' END
              ELSE 'reject' END AS start_clip
  FROM r LEFT JOIN a USING (path_id)
), s2 AS (
  SELECT *, CASE WHEN start_clip = 'drop' THEN list_slice(nodes, 2, len(nodes)) ELSE nodes END AS n1,
            CASE WHEN start_clip = 'drop' THEN list_slice(lens, 2, len(lens)) ELSE lens END AS l1
  FROM s
), t AS (
  SELECT *,
         CASE WHEN o2 >= least(0.7 * l1[len(l1)], l1[len(l1)] - 20) THEN 'keep'
              WHEN o2 <= greatest(20, 0.3 * l1[len(l1)]) THEN CASE WHEN len(n1) = 1 THEN 'reject' ELSE 'drop' END
              ELSE 'reject' END AS end_clip
  FROM s2
), u AS (
  SELECT *, CASE WHEN end_clip = 'drop' THEN list_slice(n1, 1, len(n1) - 1) ELSE n1 END AS n2 FROM t
), v AS (
  SELECT path_id,
         CASE WHEN NOT valid THEN 'invalid'
              WHEN start_clip = 'reject' OR end_clip = 'reject' THEN 'rejected'
              WHEN len(list_distinct(n2)) = 1 AND o1 >= o2 THEN 'rejected'
              ELSE 'ok' END AS status, n2
  FROM u
)
SELECT path_id, CASE WHEN status = 'ok' THEN n2 END AS nodes,
       CASE WHEN status = 'ok' THEN list_transform(n2, lambda x: 1.0::DOUBLE) END AS weights, status
FROM v
