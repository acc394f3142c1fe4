-- Configured rules with a new exact name, first of repeated names, ids in list order (DuckDB SQL).
WITH fresh AS (
  SELECT c.* FROM service_config c WHERE c.name NOT IN (SELECT name FROM services)
), firsts AS (
  SELECT * FROM fresh f WHERE f.position = (SELECT min(position) FROM fresh g WHERE g.name = f.name)
), hexed AS (
  SELECT *, regexp_replace(color_hex, '^#', '') AS h FROM firsts
)
SELECT CAST((SELECT max(service_id) FROM services) + row_number() OVER (ORDER BY position) AS BIGINT) AS service_id,
       name, prefix, description,
       CAST(CASE WHEN regexp_matches(h, '^[0-9A-Fa-f]{1,8}$')
                      AND TRY_CAST(('0x' || h) AS BIGINT) <= 2147483647
                 THEN TRY_CAST(('0x' || h) AS BIGINT) ELSE 8421504 END AS INTEGER) AS color
FROM hexed
