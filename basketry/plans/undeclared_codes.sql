-- Items that are not declared region codes, with their basket counts.
WITH l AS (SELECT DISTINCT source_file, line_no, value FROM plant_lines),
f AS (SELECT source_file, line_no,
             string_split(CASE WHEN suffix(value, chr(13)) THEN left(value, length(value) - 1) ELSE value END, ',') AS f
      FROM l),
b AS (SELECT source_file, line_no - 1 AS id, f[1] AS plant, f[2:] AS items FROM f)
SELECT item, CAST(count(DISTINCT (source_file, id)) AS BIGINT) AS baskets
FROM (SELECT source_file, id, unnest(items) AS item FROM b)
WHERE item NOT IN (SELECT code FROM region_codes) GROUP BY item
