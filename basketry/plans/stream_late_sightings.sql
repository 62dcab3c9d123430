-- Arrival lag per source and UTC arrival day, each sighting once.
WITH v AS (SELECT DISTINCT sighting_id, source,
                  DATE '1970-01-01' + CAST(floor(epoch_us(received_at) / 86400000000) AS INTEGER) AS received_day,
                  epoch_us(received_at) - epoch_us(observed_at) AS lag
           FROM plant_sightings WHERE observed_at IS NOT NULL)
SELECT source, received_day, CAST(count(*) AS BIGINT) AS sightings,
       CAST(sum(CASE WHEN lag > 86400000000 THEN 1 ELSE 0 END) AS BIGINT) AS late,
       CAST(sum(CASE WHEN lag < 0 THEN 1 ELSE 0 END) AS BIGINT) AS early,
       max(lag) / 3600000000.0 AS max_lag_hours
FROM v GROUP BY source, received_day
