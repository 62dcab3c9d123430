-- Each lookup probe answered with 1, 0, or null for an unknown plant or a null side.
WITH f AS (SELECT string_split(CASE WHEN suffix(value, chr(13)) THEN left(value, length(value) - 1) ELSE value END, ',') AS f
           FROM plant_lines),
pairs AS (SELECT DISTINCT plant, region FROM (SELECT f[1] AS plant, unnest(f[2:]) AS region FROM f)),
features AS (SELECT DISTINCT f[1] AS plant FROM f)
SELECT q.probe_id, q.plant, q.region,
       CAST(CASE WHEN q.plant IS NULL OR q.region IS NULL OR k.plant IS NULL THEN NULL
                 WHEN h.plant IS NOT NULL THEN 1 ELSE 0 END AS INTEGER) AS present
FROM lookup_probes q
LEFT JOIN features k ON k.plant = q.plant
LEFT JOIN pairs h ON h.plant = q.plant AND h.region = q.region
