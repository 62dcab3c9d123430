-- One 0/1 entry per plant, in plant order, for each declared region.
WITH f AS (SELECT string_split(CASE WHEN suffix(value, chr(13)) THEN left(value, length(value) - 1) ELSE value END, ',') AS f
           FROM plant_lines),
pairs AS (SELECT DISTINCT plant, region FROM (SELECT f[1] AS plant, unnest(f[2:]) AS region FROM f)),
features AS (SELECT DISTINCT f[1] AS plant FROM f)
SELECT c.code AS region,
       list(CAST(CASE WHEN p.plant IS NULL THEN 0 ELSE 1 END AS INTEGER) ORDER BY k.plant) AS vector
FROM region_codes c CROSS JOIN features k
LEFT JOIN pairs p ON p.region = c.code AND p.plant = k.plant
GROUP BY c.code
