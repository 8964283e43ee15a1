-- Next, previous and week-earlier slice of every present slice file.
WITH k AS (SELECT DISTINCT feed, nid, net_type, date, slice FROM slice_observations),
a AS (SELECT *, (date - DATE '1970-01-01') * 144 + slice AS a FROM k)
SELECT feed, nid, net_type, date, slice,
       DATE '1970-01-01' + CAST((a + 1) // 144 AS INTEGER) AS next_date, CAST((a + 1) % 144 AS INTEGER) AS next_slice,
       DATE '1970-01-01' + CAST((a - 1) // 144 AS INTEGER) AS prev_date, CAST((a - 1) % 144 AS INTEGER) AS prev_slice,
       CAST(date - 7 AS DATE) AS shifted_date,
       EXISTS (SELECT 1 FROM a b WHERE b.feed = a.feed AND b.nid = a.nid AND b.net_type = a.net_type
               AND b.a = a.a + 1) AS next_present
FROM a
