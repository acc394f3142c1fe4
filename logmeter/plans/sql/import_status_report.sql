-- Files on hand against the import manifest (DuckDB SQL).
WITH d AS (SELECT DISTINCT file_name, line_number, line FROM log_lines),
h AS (SELECT file_name, CAST(count(*) AS BIGINT) AS lines, md5(arg_min(line, line_number)) AS first_line_checksum
      FROM d GROUP BY file_name),
j AS (SELECT coalesce(h.file_name, m.file_name) AS file_name, h.lines, h.first_line_checksum AS hc,
             m.file_name AS mname, m.first_line_checksum AS mc, m.lines_read, m.tail
      FROM h FULL OUTER JOIN import_manifest m ON h.file_name = m.file_name),
s AS (SELECT *, CASE WHEN lines IS NULL THEN 'gone' WHEN mname IS NULL THEN 'new'
                     WHEN mc IS NULL OR mc <> hc THEN 'reused'
                     WHEN coalesce(lines_read, 0) < lines THEN 'partial' ELSE 'complete' END AS status
      FROM j)
SELECT file_name, status, lines, lines_read,
       CAST(CASE WHEN status = 'partial' THEN lines - coalesce(lines_read, 0)
                 WHEN status IN ('new', 'reused') THEN lines ELSE 0 END AS BIGINT) AS pending,
       tail
FROM s
