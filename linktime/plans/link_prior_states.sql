-- Per-link Gamma prior from length and speed limit.
WITH idx AS (
  SELECT *, (row_number() OVER (ORDER BY link_id) - 1)::BIGINT AS node FROM road_links
), m AS (
  SELECT node, link_id, 0.7 * length / speed_limit AS mean
  FROM idx WHERE length > 0 AND speed_limit > 0 AND isfinite(length) AND isfinite(speed_limit)
)
SELECT node, link_id,
       mean * mean / least(mean * mean, 3600.0) AS k,
       least(mean * mean, 3600.0) / mean AS theta,
       mean
FROM m
