-- Every slice in [(2030-03-24, 140), (2030-03-25, 6)) with its filed row count.
WITH b AS (
  SELECT (DATE '2030-03-24' - DATE '1970-01-01') * 144 + 140 AS lo, (DATE '2030-03-25' - DATE '1970-01-01') * 144 + 6 AS hi
), r AS (SELECT unnest(range(lo, hi)) AS a FROM b),
s AS (SELECT DATE '1970-01-01' + CAST(a // 144 AS INTEGER) AS date, CAST(a % 144 AS INTEGER) AS slice FROM r),
c AS (SELECT date, slice, count(*) AS n FROM slice_observations GROUP BY ALL)
SELECT s.date, s.slice, CAST(s.date AS TIMESTAMP) + to_seconds(s.slice * 600) AS slice_start,
       coalesce(c.n, 0)::BIGINT AS n_rows
FROM s LEFT JOIN c ON c.date = s.date AND c.slice = s.slice
