-- The deciding sighting of every (plant, region): latest observed_at, then largest sighting_id.
WITH v AS (SELECT lower(trim(plant)) AS plant, lower(trim(region)) AS region, status, observed_at, sighting_id
           FROM plant_sightings
           WHERE plant IS NOT NULL AND trim(plant) <> '' AND region IS NOT NULL
        AND regexp_full_match(lower(trim(region)), '[a-z]{3,6}') AND observed_at IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY plant, region ORDER BY observed_at DESC, sighting_id DESC) AS rn FROM v),
state AS (SELECT plant, region, status, observed_at, sighting_id FROM r WHERE rn = 1)
SELECT plant, region, status, observed_at, sighting_id FROM state
