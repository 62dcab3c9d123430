-- Every customer's nearest seed customer by brand profile; ties to the lowest cid, seeds keep their own.
WITH p AS (SELECT DISTINCT o_custkey AS c, p_brand AS f
           FROM lineitem JOIN orders ON l_orderkey = o_orderkey JOIN part ON l_partkey = p_partkey
           WHERE o_custkey IS NOT NULL AND p_brand IS NOT NULL),
pts AS (SELECT DISTINCT c FROM p),
seeds AS (SELECT CAST(row_number() OVER (ORDER BY md5('123:' || CAST(c AS VARCHAR)), c) - 1 AS INTEGER) AS cid, c
          FROM pts ORDER BY md5('123:' || CAST(c AS VARCHAR)), c LIMIT 3),
sizes AS (SELECT c, count(*) AS n FROM p GROUP BY c),
shared AS (SELECT x.c, s.cid, count(*) AS n FROM p x JOIN p y ON x.f = y.f JOIN seeds s ON s.c = y.c GROUP BY 1, 2),
d AS (SELECT t.c, s.cid, a.n + b.n - 2 * coalesce(sh.n, 0) AS dist2
      FROM pts t JOIN sizes a ON a.c = t.c CROSS JOIN seeds s JOIN sizes b ON b.c = s.c
      LEFT JOIN shared sh ON sh.c = t.c AND sh.cid = s.cid),
best AS (SELECT c, cid, row_number() OVER (PARTITION BY c ORDER BY dist2, cid) AS rn FROM d)
SELECT b.c AS o_custkey, coalesce(s.cid, b.cid) AS cid
FROM best b LEFT JOIN seeds s ON s.c = b.c WHERE b.rn = 1
