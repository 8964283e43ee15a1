-- First and last filed slice per feed and network.
WITH k AS (SELECT DISTINCT feed, nid, net_type, date, slice FROM slice_observations),
b AS (
  SELECT feed, nid, net_type,
         min((date, slice)) AS f, max((date, slice)) AS l,
         count(*)::BIGINT AS n_slices, count(DISTINCT date)::BIGINT AS n_dates
  FROM k GROUP BY ALL
)
SELECT feed, nid, net_type,
       f[1] AS first_date, f[2] AS first_slice, CAST(f[1] AS TIMESTAMP) + to_seconds(f[2] * 600) AS first_start,
       l[1] AS last_date, l[2] AS last_slice, CAST(l[1] AS TIMESTAMP) + to_seconds(l[2] * 600) AS last_start,
       n_slices, n_dates
FROM b
