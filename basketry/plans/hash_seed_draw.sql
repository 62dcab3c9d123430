-- The first three declared codes by md5('123:<code>').
SELECT CAST(row_number() OVER (ORDER BY md5('123:' || code), code) - 1 AS INTEGER) AS cid, code
FROM region_codes ORDER BY md5('123:' || code), code LIMIT 3
