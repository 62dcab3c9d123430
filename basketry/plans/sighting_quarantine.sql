-- Sightings failing validation, once each, with the first failed rule.
SELECT DISTINCT sighting_id, reason, plant, region FROM (
  SELECT sighting_id, plant, region,
         CASE WHEN plant IS NULL OR trim(plant) = '' THEN 'no_plant'
              WHEN region IS NULL OR NOT regexp_full_match(lower(trim(region)), '[a-z]{3,6}') THEN 'bad_region'
              WHEN observed_at IS NULL THEN 'no_time' END AS reason
  FROM plant_sightings)
WHERE reason IS NOT NULL
