-- Per file: stored rows, distinct lines, copies, blank and item-less lines.
WITH l AS (SELECT DISTINCT source_file, line_no, value FROM plant_lines),
v AS (SELECT source_file, line_no,
             CASE WHEN suffix(value, chr(13)) THEN left(value, length(value) - 1) ELSE value END AS v FROM l),
c AS (SELECT source_file, line_no, regexp_full_match(v, '\s*') AS blank,
             len(list_filter(string_split(v, ',')[2:], lambda x: x <> '')) = 0 AS empty FROM v),
per AS (SELECT source_file, CAST(count(*) AS BIGINT) AS lines,
               CAST(sum(CASE WHEN blank THEN 1 ELSE 0 END) AS BIGINT) AS blank,
               CAST(sum(CASE WHEN NOT blank AND empty THEN 1 ELSE 0 END) AS BIGINT) AS no_items,
               CAST(max(line_no) AS BIGINT) AS max_line_no
        FROM c GROUP BY source_file),
r AS (SELECT source_file, CAST(count(*) AS BIGINT) AS rows FROM plant_lines GROUP BY source_file)
SELECT source_file, rows, lines, rows - lines AS copies, blank, no_items, max_line_no
FROM r JOIN per USING (source_file)
