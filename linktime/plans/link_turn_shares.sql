-- Shares of the links taken next after each link, with the log-likelihood gain
-- over an even choice.
WITH p AS (SELECT DISTINCT ON (path_id) path_id, routes FROM raw_paths),
l AS (SELECT path_id, routes[1].links AS links FROM p WHERE len(routes) = 1),
e AS (SELECT links, unnest(range(1, len(links))) AS i FROM l),
t AS (SELECT links[i] AS from_link, links[i + 1] AS to_link, count(*) AS n FROM e
      WHERE links[i] IS NOT NULL AND links[i + 1] IS NOT NULL GROUP BY ALL),
s AS (SELECT from_link, sum(n) AS total, count(*) AS k, sum(n * ln(n)) AS nl FROM t GROUP BY from_link)
SELECT from_link, to_link, n, n / total AS share, nl - total * ln(total) + total * ln(k) AS ll_gain
FROM t JOIN s USING (from_link)
