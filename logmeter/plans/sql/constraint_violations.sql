-- Dimension rows that break a declared rule, one row per row, rule and column (DuckDB SQL).
SELECT DISTINCT * FROM (
  SELECT 'users' AS table_name, 'not_null' AS rule, 'email' AS column_name, CAST(user_id AS VARCHAR) AS row_id FROM users WHERE email IS NULL
  UNION ALL SELECT 'users', 'not_null', 'first_name', CAST(user_id AS VARCHAR) FROM users WHERE first_name IS NULL
  UNION ALL SELECT 'users', 'not_null', 'last_name', CAST(user_id AS VARCHAR) FROM users WHERE last_name IS NULL
  UNION ALL SELECT 'endpoints', 'not_null', 'user_id', CAST(endpoint_id AS VARCHAR) FROM endpoints WHERE user_id IS NULL
  UNION ALL SELECT 'endpoints', 'not_null', 'name', CAST(endpoint_id AS VARCHAR) FROM endpoints WHERE name IS NULL
  UNION ALL SELECT 'endpoints', 'not_null', 'ip', CAST(endpoint_id AS VARCHAR) FROM endpoints WHERE ip IS NULL
  UNION ALL SELECT 'tokens', 'not_null', 'user_id', CAST(token_id AS VARCHAR) FROM tokens WHERE user_id IS NULL
  UNION ALL SELECT 'tokens', 'not_null', 'name', CAST(token_id AS VARCHAR) FROM tokens WHERE name IS NULL
  UNION ALL SELECT 'tokens', 'not_null', 'token', CAST(token_id AS VARCHAR) FROM tokens WHERE token IS NULL
  UNION ALL SELECT 'services', 'not_null', 'name', CAST(service_id AS VARCHAR) FROM services WHERE name IS NULL
  UNION ALL SELECT 'services', 'not_null', 'prefix', CAST(service_id AS VARCHAR) FROM services WHERE prefix IS NULL
  UNION ALL SELECT 'pricing', 'not_null', 'service_id', CAST(pricing_id AS VARCHAR) FROM pricing WHERE service_id IS NULL
  UNION ALL SELECT 'pricing', 'not_null', 'unit', CAST(pricing_id AS VARCHAR) FROM pricing WHERE unit IS NULL
  UNION ALL SELECT 'pricing', 'not_null', 'price', CAST(pricing_id AS VARCHAR) FROM pricing WHERE price IS NULL
  UNION ALL SELECT 'pricing', 'not_null', 'valid_from', CAST(pricing_id AS VARCHAR) FROM pricing WHERE valid_from IS NULL
  UNION ALL SELECT 'user_logs', 'not_null', 'user_id', CAST(user_log_id AS VARCHAR) FROM user_logs WHERE user_id IS NULL
  UNION ALL SELECT 'user_logs', 'not_null', 'action', CAST(user_log_id AS VARCHAR) FROM user_logs WHERE action IS NULL
  UNION ALL SELECT 'users', 'unique', 'email', CAST(user_id AS VARCHAR) FROM users
            WHERE email IN (SELECT email FROM users WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1)
  UNION ALL SELECT 'tokens', 'unique', 'token', CAST(token_id AS VARCHAR) FROM tokens
            WHERE token IN (SELECT token FROM tokens WHERE token IS NOT NULL GROUP BY token HAVING count(*) > 1)
  UNION ALL SELECT 'services', 'unique', 'name', CAST(service_id AS VARCHAR) FROM services
            WHERE name IN (SELECT name FROM services WHERE name IS NOT NULL GROUP BY name HAVING count(*) > 1)
  UNION ALL SELECT 'services', 'unique', 'prefix', CAST(service_id AS VARCHAR) FROM services
            WHERE prefix IN (SELECT prefix FROM services WHERE prefix IS NOT NULL GROUP BY prefix HAVING count(*) > 1)
  UNION ALL SELECT 'endpoints', 'foreign_key', 'user_id', CAST(endpoint_id AS VARCHAR) FROM endpoints
            WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM users WHERE user_id IS NOT NULL)
  UNION ALL SELECT 'tokens', 'foreign_key', 'user_id', CAST(token_id AS VARCHAR) FROM tokens
            WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM users WHERE user_id IS NOT NULL)
  UNION ALL SELECT 'pricing', 'foreign_key', 'user_id', CAST(pricing_id AS VARCHAR) FROM pricing
            WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM users WHERE user_id IS NOT NULL)
  UNION ALL SELECT 'user_logs', 'foreign_key', 'user_id', CAST(user_log_id AS VARCHAR) FROM user_logs
            WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM users WHERE user_id IS NOT NULL)
  UNION ALL SELECT 'pricing', 'foreign_key', 'service_id', CAST(pricing_id AS VARCHAR) FROM pricing
            WHERE service_id IS NOT NULL AND service_id NOT IN (SELECT service_id FROM services WHERE service_id IS NOT NULL)
  UNION ALL SELECT 'pricing', 'valid_interval', 'valid_till', CAST(pricing_id AS VARCHAR) FROM pricing
            WHERE valid_till IS NOT NULL AND valid_till <= valid_from
  UNION ALL SELECT 'pricing', 'positive_unit', 'unit', CAST(pricing_id AS VARCHAR) FROM pricing WHERE unit <= 0
) v
