-- Chao's estimate of the plants of each region from valid present sightings, each sighting_id once.
WITH v AS (SELECT DISTINCT sighting_id, lower(trim(plant)) AS plant, lower(trim(region)) AS region
           FROM plant_sightings
           WHERE plant IS NOT NULL AND trim(plant) <> '' AND region IS NOT NULL AND status = 'present'
        AND regexp_full_match(lower(trim(region)), '[a-z]{3,6}') AND observed_at IS NOT NULL),
c AS (SELECT region, plant, count(*) AS n FROM v GROUP BY region, plant),
r AS (SELECT region, CAST(sum(n) AS BIGINT) AS sightings, count(*) AS plants,
             count(*) FILTER (n = 1) AS once, count(*) FILTER (n = 2) AS twice FROM c GROUP BY region)
SELECT region, sightings, plants, once, twice,
       plants + (sightings - 1) / sightings * CASE WHEN twice > 0 THEN once * once / (2 * twice) ELSE once * (once - 1) / 2 END AS estimate
FROM r
