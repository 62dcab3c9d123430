-- Squared distance between the plant vectors of two regions per probe.
WITH f AS (SELECT string_split(CASE WHEN suffix(value, chr(13)) THEN left(value, length(value) - 1) ELSE value END, ',') AS f
           FROM plant_lines),
pairs AS (SELECT DISTINCT plant, region FROM (SELECT f[1] AS plant, unnest(f[2:]) AS region FROM f)),
features AS (SELECT DISTINCT f[1] AS plant FROM f),
sizes AS (SELECT region, count(*) AS n FROM pairs GROUP BY region),
shared AS (SELECT q.pair_id, count(*) AS n FROM distance_probes q
           JOIN pairs a ON a.region = q.region_a JOIN pairs b ON b.region = q.region_b AND b.plant = a.plant
           GROUP BY q.pair_id)
SELECT q.pair_id, q.region_a, q.region_b,
       CAST(CASE WHEN q.region_a IS NULL OR q.region_b IS NULL THEN NULL
                 ELSE coalesce(sa.n, 0) + coalesce(sb.n, 0) - 2 * coalesce(s.n, 0) END AS BIGINT) AS dist2
FROM distance_probes q
LEFT JOIN sizes sa ON sa.region = q.region_a
LEFT JOIN sizes sb ON sb.region = q.region_b
LEFT JOIN shared s ON s.pair_id = q.pair_id
