-- MD5 of every distinct line and of its file's first line (DuckDB SQL).
WITH d AS (SELECT DISTINCT file_name, line_number, line FROM log_lines),
f AS (SELECT file_name, md5(arg_min(line, line_number)) AS first_line_checksum FROM d GROUP BY file_name)
SELECT d.file_name, d.line_number, md5(d.line) AS line_checksum, f.first_line_checksum
FROM d JOIN f ON d.file_name = f.file_name
