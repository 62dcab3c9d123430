-- Present sightings and distinct plants per region and UTC day, each sighting once.
WITH v AS (SELECT DISTINCT sighting_id, lower(trim(plant)) AS plant, lower(trim(region)) AS region,
                  DATE '1970-01-01' + CAST(floor(epoch_us(observed_at) / 86400000000) AS INTEGER) AS day
           FROM plant_sightings
           WHERE status = 'present' AND plant IS NOT NULL AND trim(plant) <> '' AND region IS NOT NULL
        AND regexp_full_match(lower(trim(region)), '[a-z]{3,6}') AND observed_at IS NOT NULL)
SELECT region, day, CAST(count(*) AS BIGINT) AS sightings, CAST(count(DISTINCT plant) AS BIGINT) AS plants
FROM v GROUP BY region, day
