-- The three closest other declared regions of each declared region.
WITH f AS (SELECT string_split(CASE WHEN suffix(value, chr(13)) THEN left(value, length(value) - 1) ELSE value END, ',') AS f
           FROM plant_lines),
pairs AS (SELECT DISTINCT plant, region FROM (SELECT f[1] AS plant, unnest(f[2:]) AS region FROM f)),
features AS (SELECT DISTINCT f[1] AS plant FROM f),
d AS (SELECT region, plant FROM pairs WHERE region IN (SELECT code FROM region_codes)),
sizes AS (SELECT c.code AS region, count(d.plant) AS n FROM region_codes c LEFT JOIN d ON d.region = c.code GROUP BY c.code),
shared AS (SELECT a.region AS ra, b.region AS rb, count(*) AS n FROM d a JOIN d b ON a.plant = b.plant GROUP BY 1, 2),
g AS (SELECT x.region AS region_a, y.region AS region_b, x.n AS size_a, y.n AS size_b, coalesce(s.n, 0) AS shared
      FROM sizes x, sizes y LEFT JOIN shared s ON s.ra = x.region AND s.rb = y.region),
r AS (SELECT region_a AS region, region_b AS neighbour, CAST(size_a + size_b - 2 * shared AS BIGINT) AS dist2,
             row_number() OVER (PARTITION BY region_a ORDER BY size_a + size_b - 2 * shared, region_b) AS rank
      FROM g WHERE region_a <> region_b)
SELECT region, CAST(rank AS INTEGER) AS rank, neighbour, dist2 FROM r WHERE rank <= 3
