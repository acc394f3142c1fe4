-- Billing fields of every well-formed line (DuckDB SQL).
WITH u AS (
  SELECT DISTINCT file_name, line_number,
         CASE WHEN regexp_matches(line, '(?s)^message repeated ([0-9]+) times: \[ *(.*)\]$')
              THEN regexp_extract(line, '(?s)^message repeated ([0-9]+) times: \[ *(.*)\]$', 2) ELSE line END AS t
  FROM log_lines
), p AS (
  SELECT file_name, line_number, parsed.rest AS rest
  FROM (SELECT file_name, line_number,
               regexp_extract(t, '(?s)^([^ ]+) - ([^ ]+) \[([0-9]{2})/(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/([0-9]{4}):([0-9]{2}):([0-9]{2}):([0-9]{2}) ([+-][0-9]{4})\] "([^ ]+) ([^ ]+) ([^ ]+)" ([0-9]{3}) ([0-9]+|-) "([^"]*)" "([^"]*)"(.*)$',
                              ['addr', 'usr', 'dd', 'mon', 'yyyy', 'hh', 'mi', 'ss', 'off', 'method', 'request', 'protocol', 'status', 'bytes', 'referer', 'agent', 'rest']) AS parsed,
               regexp_matches(t, '(?s)^([^ ]+) - ([^ ]+) \[([0-9]{2})/(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/([0-9]{4}):([0-9]{2}):([0-9]{2}):([0-9]{2}) ([+-][0-9]{4})\] "([^ ]+) ([^ ]+) ([^ ]+)" ([0-9]{3}) ([0-9]+|-) "([^"]*)" "([^"]*)"(.*)$') AS matched
        FROM u) x
  WHERE matched AND try_strptime(parsed.dd || '/' || parsed.mon || '/' || parsed.yyyy || ' ' || parsed.hh || ':' || parsed.mi || ':' || parsed.ss,
                                 '%d/%b/%Y %H:%M:%S') IS NOT NULL
)
SELECT file_name, line_number,
       coalesce(CASE WHEN regexp_matches(regexp_extract(rest, '(?:^| )billing:infclen=([^ ]*)', 1), '^[0-9]+$')
                     THEN TRY_CAST(regexp_extract(rest, '(?:^| )billing:infclen=([^ ]*)', 1) AS BIGINT) END, 0) AS unit,
       CASE WHEN regexp_matches(rest, '(?:^| )billing:token=') AND regexp_extract(rest, '(?:^| )billing:token=([^ ]*)', 1) <> '-'
            THEN regexp_extract(rest, '(?:^| )billing:token=([^ ]*)', 1) END AS token,
       regexp_matches(rest, '(?:^| )billing:') AS has_billing
FROM p
