-- Pairs where the normalised distribution lines and the sighting state disagree.
WITH v AS (SELECT lower(trim(plant)) AS plant, lower(trim(region)) AS region, status, observed_at, sighting_id
           FROM plant_sightings
           WHERE plant IS NOT NULL AND trim(plant) <> '' AND region IS NOT NULL
        AND regexp_full_match(lower(trim(region)), '[a-z]{3,6}') AND observed_at IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY plant, region ORDER BY observed_at DESC, sighting_id DESC) AS rn FROM v),
state AS (SELECT plant, region, status, observed_at, sighting_id FROM r WHERE rn = 1),
f AS (SELECT string_split(CASE WHEN suffix(value, chr(13)) THEN left(value, length(value) - 1) ELSE value END, ',') AS f
      FROM plant_lines),
atlas AS (SELECT DISTINCT plant, region FROM (
            SELECT lower(trim(f[1])) AS plant, lower(trim(unnest(f[2:]))) AS region FROM f) WHERE region <> ''),
both_sides AS (SELECT coalesce(a.plant, s.plant) AS plant, coalesce(a.region, s.region) AS region,
                      a.plant IS NOT NULL AS in_atlas, s.status AS sighted
               FROM atlas a FULL OUTER JOIN state s ON a.plant = s.plant AND a.region = s.region)
SELECT plant, region, in_atlas, sighted FROM both_sides
WHERE in_atlas <> coalesce(sighted = 'present', false)
