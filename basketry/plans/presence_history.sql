-- Spans of unchanged status per (plant, region); of sightings at one time the largest sighting_id counts.
WITH valid AS (
  SELECT lower(trim(plant)) AS plant, lower(trim(region)) AS region, observed_at, arg_max(status, sighting_id) AS status
  FROM plant_sightings
  WHERE trim(plant) <> '' AND regexp_full_match(lower(trim(region)), '[a-z]{3,6}') AND observed_at IS NOT NULL
  GROUP BY ALL
), marked AS (
  SELECT *, lag(status) OVER (PARTITION BY plant, region ORDER BY observed_at) AS before FROM valid
)
SELECT plant, region, status, observed_at AS valid_from,
  lead(observed_at) OVER (PARTITION BY plant, region ORDER BY observed_at) AS valid_to
FROM marked
WHERE before IS DISTINCT FROM status
