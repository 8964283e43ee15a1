-- Rows filed in a slice other than the slice of their event time.
WITH e AS (
  SELECT feed, nid, net_type, date, slice, CAST(time AS DATE) AS event_date,
         CAST(floor((hour(time) * 3600 + minute(time) * 60 + floor(second(time))) / 600) AS INTEGER) AS event_slice
  FROM slice_observations
)
SELECT feed, nid, net_type, date, slice, event_date, event_slice,
       CAST((date - event_date) * 144 + slice - event_slice AS INTEGER) AS lag_slices,
       count(*)::BIGINT AS n_rows
FROM e
WHERE date <> event_date OR slice <> event_slice
GROUP BY ALL
