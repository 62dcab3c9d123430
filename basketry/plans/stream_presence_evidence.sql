-- What the valid sightings of each (plant, region) say, each sighting_id once.
WITH v AS (SELECT DISTINCT sighting_id, lower(trim(plant)) AS plant, lower(trim(region)) AS region, status, observed_at, source
           FROM plant_sightings
           WHERE plant IS NOT NULL AND trim(plant) <> '' AND region IS NOT NULL
        AND regexp_full_match(lower(trim(region)), '[a-z]{3,6}') AND observed_at IS NOT NULL)
SELECT plant, region, arg_max(status, (observed_at, sighting_id)) AS status,
       count(*) FILTER (status = 'present') AS present, count(*) FILTER (status = 'absent') AS absent,
       coalesce(list(DISTINCT source ORDER BY source) FILTER (status = 'present'), []) AS sources,
       min(observed_at) FILTER (status = 'present') AS first_present, max(observed_at) FILTER (status = 'present') AS last_present
FROM v GROUP BY plant, region
