-- The 15 brand rules ranked by antecedent size, then interest.
WITH RECURSIVE
m AS (SELECT DISTINCT l_orderkey AS b, p_brand AS i FROM lineitem JOIN part ON l_partkey = p_partkey
      WHERE l_orderkey IS NOT NULL AND p_brand IS NOT NULL),
n AS (SELECT count(DISTINCT b) AS n FROM m),
sub AS (SELECT b, [i] AS items, i AS top FROM m
        UNION ALL
        SELECT s.b, list_append(s.items, m.i), m.i FROM sub s JOIN m ON m.b = s.b AND m.i > s.top),
fi AS (SELECT items, CAST(count(*) AS BIGINT) AS freq FROM sub GROUP BY items
       HAVING count(*) >= (SELECT ceil(CAST(0.0035 AS DOUBLE) * n) FROM n)),
r AS (SELECT a.items AS antecedent, [x.c] AS consequent, CAST(x.freq AS DOUBLE) / a.freq AS confidence
      FROM (SELECT items, freq, unnest(items) AS c FROM fi) x
      JOIN fi a ON a.items = list_filter(x.items, lambda e: e <> x.c)
      WHERE CAST(x.freq AS DOUBLE) / a.freq >= CAST(0.15 AS DOUBLE)),
s AS (SELECT r.antecedent, r.consequent, r.confidence, f.items, f.freq,
             abs(r.confidence - CAST(f.freq AS DOUBLE) / n.n) AS interest
      FROM r JOIN fi f ON f.items = r.consequent, n)
SELECT CAST(row_number() OVER (ORDER BY len(antecedent) DESC, interest DESC, antecedent, consequent) AS INTEGER) AS rank,
       antecedent, consequent, confidence, items, freq, interest
FROM s ORDER BY len(antecedent) DESC, interest DESC, antecedent, consequent LIMIT 15
