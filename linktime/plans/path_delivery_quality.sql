-- Delivery quality per feed and start day: repeats, late arrivals, missing
-- or non-positive durations, ambiguous and empty routes.
WITH r AS (SELECT feed, CAST(start_time AS DATE) AS date, count(*)::BIGINT AS n_rows FROM raw_paths GROUP BY ALL),
p AS (SELECT DISTINCT ON (path_id) * FROM raw_paths),
d AS (
  SELECT feed, CAST(start_time AS DATE) AS date, count(*)::BIGINT AS n_paths,
    count(*) FILTER (WHERE received_at > coalesce(end_time, start_time) + INTERVAL 1 HOUR)::BIGINT AS n_late,
    count(*) FILTER (WHERE end_time IS NULL)::BIGINT AS n_missing_end,
    count(*) FILTER (WHERE end_time <= start_time)::BIGINT AS n_negative,
    count(*) FILTER (WHERE len(routes) > 1)::BIGINT AS n_ambiguous,
    count(*) FILTER (WHERE routes IS NULL OR len(routes) = 0)::BIGINT AS n_no_route,
    max((epoch_us(received_at) - epoch_us(coalesce(end_time, start_time))) / 1e6) AS max_delay_s
  FROM p GROUP BY ALL
)
SELECT feed, date, n_rows, n_paths, n_rows - n_paths AS n_repeats, n_late, n_missing_end, n_negative,
       n_ambiguous, n_no_route, max_delay_s
FROM r JOIN d USING (feed, date)
