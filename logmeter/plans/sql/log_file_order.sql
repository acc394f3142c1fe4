-- Files ordered by the time of their lowest-numbered well-formed line (DuckDB SQL).
WITH f AS (
  SELECT file_name, arg_min(time_local, line_number) AS first_time
  FROM ({{parse_log_lines}}) p
  WHERE reject_reason IS DISTINCT FROM 'malformed'
  GROUP BY file_name
)
SELECT file_name, first_time,
       CAST(row_number() OVER (ORDER BY first_time, file_name) AS INTEGER) AS position,
       first_time < TIMESTAMP '2024-03-25 00:00:00' AS before_mark
FROM f
