-- Clean baskets: trimmed plant, trimmed lower-case distinct non-empty items, no failed rule.
WITH l AS (SELECT DISTINCT source_file, line_no, value FROM plant_lines),
v AS (SELECT source_file, line_no,
             CASE WHEN suffix(value, chr(13)) THEN left(value, length(value) - 1) ELSE value END AS v FROM l),
p AS (SELECT source_file, line_no, v, string_split(v, ',') AS f FROM v),
c AS (SELECT source_file, line_no, regexp_full_match(v, '\s*') AS blank, trim(f[1]) AS plant,
             list_filter(list_transform(f[2:], lambda x: lower(trim(x))), lambda x: x <> '') AS raw FROM p),
d AS (SELECT *, list_filter(raw, lambda x, i: list_position(raw, x) = i) AS items FROM c)
SELECT source_file, line_no - 1 AS id, plant, items FROM d
WHERE NOT blank AND plant <> '' AND len(items) > 0
  AND len(list_filter(items, lambda x: NOT regexp_full_match(x, '[a-z]{3,6}'))) = 0
