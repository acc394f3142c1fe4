-- Lines with the syslog repeat wrapper removed (DuckDB SQL).
SELECT DISTINCT file_name, line_number,
       CASE WHEN regexp_matches(line, '(?s)^message repeated ([0-9]+) times: \[ *(.*)\]$')
            THEN regexp_extract(line, '(?s)^message repeated ([0-9]+) times: \[ *(.*)\]$', 2) ELSE line END AS line,
       regexp_matches(line, '(?s)^message repeated ([0-9]+) times: \[ *(.*)\]$') AS was_wrapped,
       CASE WHEN regexp_matches(line, '(?s)^message repeated ([0-9]+) times: \[ *(.*)\]$')
            THEN TRY_CAST(regexp_extract(line, '(?s)^message repeated ([0-9]+) times: \[ *(.*)\]$', 1) AS INTEGER) END AS repeat_count
FROM log_lines
