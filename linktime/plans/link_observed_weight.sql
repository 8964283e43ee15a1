-- Per step and link, decayed weight of the window's observations over each
-- occurrence of the link, and the observations containing it.
WITH n AS (SELECT count(*) AS n FROM road_links),
o AS (SELECT DISTINCT * FROM slice_observations),
v AS (
  SELECT o.time, o.nodes, coalesce(o.weights, list_transform(o.nodes, lambda x: 1.0::DOUBLE)) AS weights, o.total
  FROM o, n
  WHERE len(o.nodes) > 0
    AND list_bool_and(list_transform(o.nodes, lambda x: coalesce(x >= 0 AND x < n.n, false)))
    AND (o.weights IS NULL OR (len(o.weights) = len(o.nodes)
         AND list_bool_and(list_transform(o.weights, lambda x: coalesce(x > 0 AND x <= 1, false)))))
    AND isfinite(o.total) AND o.total > 0
),
st AS (SELECT CAST(i AS INTEGER) AS step, TIMESTAMP '2030-03-25 06:00:00' + to_minutes(CAST(20 * i AS BIGINT)) AS t
       FROM range(10) a(i)),
vi AS (SELECT row_number() OVER () AS oid, * FROM v),
sw AS (
  SELECT step, oid, nodes, exp(-((epoch_us(t) - epoch_us(vi.time)) / 1e6) / 1200.0) AS w
  FROM st JOIN vi ON vi.time >= st.t - INTERVAL 40 MINUTE AND vi.time <= st.t
), e AS (SELECT step, oid, w, unnest(nodes) AS node FROM sw)
SELECT step, node, sum(w) AS count, count(DISTINCT oid)::BIGINT AS n_obs FROM e GROUP BY step, node
