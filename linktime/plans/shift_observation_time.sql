-- All rows one day earlier, refiled by the slice of the shifted time.
WITH s AS (SELECT *, time - INTERVAL 1 DAY AS t FROM slice_observations)
SELECT feed, nid, net_type, CAST(t AS DATE) AS date,
       CAST((epoch_us(t) - epoch_us(date_trunc('day', t))) // 600000000 AS INTEGER) AS slice,
       t AS time, nodes, weights, total
FROM s
