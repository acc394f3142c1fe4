-- Well-formed lines dated from 2024-03-25 up to 2024-04-09 excluded (DuckDB SQL).
SELECT file_name, line_number, CAST(time_local AS DATE) AS log_date
FROM ({{parse_log_lines}}) p
WHERE reject_reason IS DISTINCT FROM 'malformed'
  AND CAST(time_local AS DATE) >= DATE '2024-03-25' AND CAST(time_local AS DATE) < DATE '2024-04-09'
