-- Files whose (name, first-line checksum) pair is not in the manifest (DuckDB SQL).
WITH d AS (SELECT DISTINCT file_name, line_number, line FROM log_lines),
h AS (SELECT file_name, CAST(count(*) AS BIGINT) AS lines, md5(arg_min(line, line_number)) AS first_line_checksum
      FROM d GROUP BY file_name)
SELECT h.file_name, h.first_line_checksum,
       EXISTS (SELECT 1 FROM import_manifest m WHERE m.file_name = h.file_name) AS reused, h.lines
FROM h
WHERE NOT EXISTS (SELECT 1 FROM import_manifest m
                  WHERE m.file_name = h.file_name AND m.first_line_checksum = h.first_line_checksum)
