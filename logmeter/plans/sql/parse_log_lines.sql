-- Lenient parse of every distinct log line (DuckDB SQL over the input tables).
WITH d AS (
  SELECT DISTINCT file_name, line_number, line FROM log_lines
), u AS (
  SELECT file_name, line_number,
         CASE WHEN regexp_matches(line, '(?s)^message repeated ([0-9]+) times: \[ *(.*)\]$')
              THEN regexp_extract(line, '(?s)^message repeated ([0-9]+) times: \[ *(.*)\]$', 2)
              ELSE line END AS t
  FROM d
), m AS (
  SELECT file_name, line_number,
         regexp_matches(t, '(?s)^([^ ]+) - ([^ ]+) \[([0-9]{2})/(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/([0-9]{4}):([0-9]{2}):([0-9]{2}):([0-9]{2}) ([+-][0-9]{4})\] "([^ ]+) ([^ ]+) ([^ ]+)" ([0-9]{3}) ([0-9]+|-) "([^"]*)" "([^"]*)"(.*)$') AS matched,
         regexp_extract(t, '(?s)^([^ ]+) - ([^ ]+) \[([0-9]{2})/(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/([0-9]{4}):([0-9]{2}):([0-9]{2}):([0-9]{2}) ([+-][0-9]{4})\] "([^ ]+) ([^ ]+) ([^ ]+)" ([0-9]{3}) ([0-9]+|-) "([^"]*)" "([^"]*)"(.*)$',
                        ['addr', 'usr', 'dd', 'mon', 'yyyy', 'hh', 'mi', 'ss', 'off', 'method', 'request', 'protocol', 'status', 'bytes', 'referer', 'agent', 'rest']) AS g
  FROM u
), p AS (
  SELECT file_name, line_number, g,
         CASE WHEN matched THEN try_strptime(g.dd || '/' || g.mon || '/' || g.yyyy || ' ' || g.hh || ':' || g.mi || ':' || g.ss, '%d/%b/%Y %H:%M:%S') END AS ts
  FROM m
), ok AS (
  SELECT *, ts IS NOT NULL AS good FROM p
)
SELECT file_name, line_number,
       CASE WHEN good THEN g.addr END AS remote_addr,
       CASE WHEN good AND g.usr <> '-' THEN g.usr END AS remote_user,
       CASE WHEN good THEN CAST(ts AS TIMESTAMP) END AS time_local,
       CASE WHEN good THEN g.off END AS utc_offset,
       CASE WHEN good THEN g.method END AS method,
       CASE WHEN good THEN g.request END AS request,
       CASE WHEN good THEN g.protocol END AS protocol,
       CASE WHEN good THEN TRY_CAST(g.status AS INTEGER) END AS status,
       CASE WHEN good THEN coalesce(TRY_CAST(g.bytes AS BIGINT), 0) END AS body_bytes_sent,
       CASE WHEN good AND g.referer <> '-' THEN g.referer END AS http_referer,
       CASE WHEN good AND g.agent <> '-' THEN g.agent END AS http_user_agent,
       CASE WHEN good THEN coalesce(CASE WHEN regexp_matches(regexp_extract(g.rest, '(?:^| )billing:infclen=([^ ]*)', 1), '^[0-9]+$')
                                         THEN TRY_CAST(regexp_extract(g.rest, '(?:^| )billing:infclen=([^ ]*)', 1) AS BIGINT) END, 0) END AS unit,
       CASE WHEN good AND regexp_matches(g.rest, '(?:^| )billing:token=')
                 AND regexp_extract(g.rest, '(?:^| )billing:token=([^ ]*)', 1) <> '-'
            THEN regexp_extract(g.rest, '(?:^| )billing:token=([^ ]*)', 1) END AS token,
       CASE WHEN NOT good THEN 'malformed'
            WHEN TRY_CAST(g.status AS INTEGER) NOT BETWEEN 200 AND 299 THEN 'status'
            WHEN regexp_matches(g.request, '\.(gif|jpg|jpeg|tiff|png|js|css|eot|ico|svg)$') THEN 'static'
       END AS reject_reason
FROM ok
