-- Slice files present per feed and network with start time and row count.
SELECT feed, nid, net_type, date, slice,
       CAST(date AS TIMESTAMP) + to_seconds(slice * 600) AS slice_start,
       count(*)::BIGINT AS n_rows
FROM slice_observations
GROUP BY ALL
