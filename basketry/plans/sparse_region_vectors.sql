-- Ascending plant coordinates of each declared region, and the number of plants.
WITH f AS (SELECT string_split(CASE WHEN suffix(value, chr(13)) THEN left(value, length(value) - 1) ELSE value END, ',') AS f
           FROM plant_lines),
pairs AS (SELECT DISTINCT plant, region FROM (SELECT f[1] AS plant, unnest(f[2:]) AS region FROM f)),
features AS (SELECT DISTINCT f[1] AS plant FROM f),
idx AS (SELECT plant, CAST(row_number() OVER (ORDER BY plant) - 1 AS INTEGER) AS i FROM features),
d AS (SELECT count(*) AS d FROM features)
SELECT c.code AS region,
       coalesce((SELECT list(i ORDER BY i) FROM pairs p JOIN idx USING (plant) WHERE p.region = c.code),
                CAST([] AS INTEGER[])) AS indices,
       CAST((SELECT d FROM d) AS BIGINT) AS d
FROM region_codes c
