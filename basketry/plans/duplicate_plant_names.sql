-- Plant names heading two or more baskets, and whether their item sets differ.
WITH l AS (SELECT DISTINCT source_file, line_no, value FROM plant_lines),
f AS (SELECT source_file, line_no,
             string_split(CASE WHEN suffix(value, chr(13)) THEN left(value, length(value) - 1) ELSE value END, ',') AS f
      FROM l),
b AS (SELECT source_file, line_no - 1 AS id, f[1] AS plant, f[2:] AS items FROM f)
SELECT plant, CAST(count(*) AS BIGINT) AS baskets, CAST(count(DISTINCT source_file) AS BIGINT) AS files,
       count(DISTINCT list_sort(list_distinct(items))) > 1 AS conflicting
FROM b GROUP BY plant HAVING count(*) >= 2
