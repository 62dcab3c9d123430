-- Squared distances between the 0/1 part vectors of every pair of nations.
WITH p AS (SELECT DISTINCT n_name AS nation, l_partkey AS part
           FROM lineitem JOIN supplier ON l_suppkey = s_suppkey JOIN nation ON s_nationkey = n_nationkey
           WHERE n_name IS NOT NULL AND l_partkey IS NOT NULL),
names AS (SELECT DISTINCT n_name AS nation FROM nation WHERE n_name IS NOT NULL),
sizes AS (SELECT x.nation, count(p.part) AS n FROM names x LEFT JOIN p USING (nation) GROUP BY x.nation),
shared AS (SELECT a.nation AS na, b.nation AS nb, count(*) AS n FROM p a JOIN p b ON a.part = b.part
           WHERE a.nation < b.nation GROUP BY 1, 2)
SELECT x.nation AS nation_a, y.nation AS nation_b, CAST(x.n + y.n - 2 * coalesce(s.n, 0) AS BIGINT) AS dist2
FROM sizes x JOIN sizes y ON x.nation < y.nation
LEFT JOIN shared s ON s.na = x.nation AND s.nb = y.nation
