-- Endpoints and tokens of known users in one table (DuckDB SQL).
SELECT e.user_id, 'endpoint' AS kind, e.endpoint_id AS item_id, e.name, e.ip, e.start_date,
       CAST(NULL AS TIMESTAMP) AS end_date, e.is_active
FROM endpoints e WHERE e.user_id IN (SELECT user_id FROM users)
UNION ALL
SELECT t.user_id, 'token', t.token_id, t.name, CAST(NULL AS VARCHAR), t.start_date, t.end_date, CAST(NULL AS BOOLEAN)
FROM tokens t WHERE t.user_id IN (SELECT user_id FROM users)
