-- Convertible paths as timed observations with their start slice and the
-- number of converted paths filed in the same slice.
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
  SELECT e.path_id, bool_and(l.node IS NOT NULL AND l.length > 0) AS known, count(DISTINCT e.link_id) AS n_distinct,
         max(e.pos) AS n_pos, list(l.node ORDER BY e.pos) AS nodes, list(l.length ORDER BY e.pos) AS lens
  FROM e LEFT JOIN l USING (link_id) GROUP BY e.path_id
), y AS (
  SELECT r.path_id, r.single, a.known, a.n_distinct, r.o1, r.o2,
         CASE WHEN a.n_distinct = 1 THEN [a.nodes[1]] ELSE a.nodes END AS ns,
         CASE WHEN a.n_distinct = 1 THEN [(r.o2 - r.o1) / a.lens[1]]
              ELSE list_transform(generate_series(1, a.n_pos), lambda i:
                     CASE WHEN i = 1 THEN (a.lens[1] - r.o1) / a.lens[1]
                          WHEN i = a.n_pos THEN r.o2 / a.lens[a.n_pos] ELSE 1.0 END) END AS ys
  FROM r LEFT JOIN a USING (path_id)
), k AS (
  SELECT *, list_filter(generate_series(1, len(ys)), lambda i: ys[i] >= 0 AND ys[i] <= 1 AND pow(ys[i], 1.5) >= 0.1) AS idx
  FROM y
), m AS (
  SELECT path_id,
    CASE WHEN NOT single THEN 'no_single_route'
         WHEN NOT known THEN 'unknown_link'
         WHEN o1 IS NULL OR o2 IS NULL THEN 'no_offset'
         WHEN n_distinct = 1 AND NOT (ys[1] > 0.6) THEN 'short_single'
         WHEN len(idx) = 0 THEN 'empty_mask'
         ELSE 'ok' END AS status,
    list_transform(idx, lambda i: ns[i]) AS mnodes,
    list_transform(idx, lambda i: pow(ys[i], 1.5)) AS mweights
  FROM k
),
c AS (
  SELECT p.path_id, p.feed, CAST(p.start_time AS DATE) AS date,
         CAST((epoch_us(p.start_time) - epoch_us(date_trunc('day', p.start_time))) // 600000000 AS INTEGER) AS slice,
         p.start_time AS time, m.mnodes AS nodes, m.mweights AS weights,
         (epoch_us(p.end_time) - epoch_us(p.start_time)) / 1e6 AS total
  FROM p JOIN m USING (path_id)
  WHERE m.status = 'ok' AND p.end_time IS NOT NULL
)
SELECT *, count(*) OVER (PARTITION BY feed, date, slice)::BIGINT AS n_in_slice FROM c
