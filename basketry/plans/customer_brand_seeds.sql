-- The three customers first by md5('123:<o_custkey>').
WITH p AS (SELECT DISTINCT o_custkey AS c, p_brand AS f
           FROM lineitem JOIN orders ON l_orderkey = o_orderkey JOIN part ON l_partkey = p_partkey
           WHERE o_custkey IS NOT NULL AND p_brand IS NOT NULL),
pts AS (SELECT DISTINCT c FROM p),
seeds AS (SELECT CAST(row_number() OVER (ORDER BY md5('123:' || CAST(c AS VARCHAR)), c) - 1 AS INTEGER) AS cid, c
          FROM pts ORDER BY md5('123:' || CAST(c AS VARCHAR)), c LIMIT 3)
SELECT cid, c AS o_custkey FROM seeds
