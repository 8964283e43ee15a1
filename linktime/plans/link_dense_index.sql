-- Dense link index: 0-based position of link_id in ascending byte order.
SELECT link_id, (row_number() OVER (ORDER BY link_id) - 1)::BIGINT AS node
FROM road_links
