-- Strict parse: the lenient parse plus IPv4, '+' offset and billing field tests (DuckDB SQL).
WITH p AS ({{parse_log_lines}}),
r AS (
  SELECT p.*, regexp_extract(
           CASE WHEN regexp_matches(l.line, '(?s)^message repeated ([0-9]+) times: \[ *(.*)\]$')
                THEN regexp_extract(l.line, '(?s)^message repeated ([0-9]+) times: \[ *(.*)\]$', 2) ELSE l.line END,
           '(?s)^([^ ]+) - ([^ ]+) \[([0-9]{2})/(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/([0-9]{4}):([0-9]{2}):([0-9]{2}):([0-9]{2}) ([+-][0-9]{4})\] "([^ ]+) ([^ ]+) ([^ ]+)" ([0-9]{3}) ([0-9]+|-) "([^"]*)" "([^"]*)"(.*)$',
           ['addr', 'usr', 'dd', 'mon', 'yyyy', 'hh', 'mi', 'ss', 'off', 'method', 'request', 'protocol', 'status', 'bytes', 'referer', 'agent', 'rest']).rest AS rest
  FROM p JOIN (SELECT DISTINCT file_name, line_number, line FROM log_lines) l
    ON l.file_name = p.file_name AND l.line_number = p.line_number
), s AS (
  SELECT *, reject_reason IS NOT DISTINCT FROM 'malformed'
            OR NOT (regexp_matches(remote_addr, '^[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+$')
                    AND starts_with(utc_offset, '+')
                    AND regexp_matches(rest, '(?:^| )billing:')) AS bad
  FROM r
)
SELECT file_name, line_number,
       CASE WHEN NOT bad THEN remote_addr END AS remote_addr,
       CASE WHEN NOT bad THEN time_local END AS time_local,
       CASE WHEN NOT bad THEN request END AS request,
       CASE WHEN NOT bad THEN status END AS status,
       CASE WHEN NOT bad THEN body_bytes_sent END AS body_bytes_sent,
       CASE WHEN NOT bad THEN unit END AS unit,
       CASE WHEN NOT bad THEN token END AS token,
       CASE WHEN bad THEN 'malformed' ELSE reject_reason END AS reject_reason
FROM s
