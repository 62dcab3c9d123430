-- Distinct presence pairs of declared regions.
WITH f AS (SELECT string_split(CASE WHEN suffix(value, chr(13)) THEN left(value, length(value) - 1) ELSE value END, ',') AS f
           FROM plant_lines),
pairs AS (SELECT DISTINCT plant, region FROM (SELECT f[1] AS plant, unnest(f[2:]) AS region FROM f)),
features AS (SELECT DISTINCT f[1] AS plant FROM f)
SELECT region, plant FROM pairs WHERE region IN (SELECT code FROM region_codes)
