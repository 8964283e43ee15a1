-- Rows of 2030-03-11 moved onto 2030-03-25 with their time of day.
SELECT feed, nid, net_type, DATE '2030-03-25' AS date, slice,
       TIMESTAMP '2030-03-25 00:00:00' + (time - date_trunc('day', time)) AS time, nodes, weights, total
FROM slice_observations
WHERE CAST(time AS DATE) = DATE '2030-03-11'
