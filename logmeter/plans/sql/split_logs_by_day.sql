-- Well-formed lines with their own log date, raw text unchanged (DuckDB SQL).
SELECT CAST(p.time_local AS DATE) AS log_date, p.file_name, p.line_number, l.line
FROM ({{parse_log_lines}}) p
JOIN (SELECT DISTINCT file_name, line_number, line FROM log_lines) l
  ON l.file_name = p.file_name AND l.line_number = p.line_number
WHERE p.reject_reason IS DISTINCT FROM 'malformed'
