-- Latest exact 'login' per user (DuckDB SQL).
SELECT user_id, max(create_time) AS last_login, CAST(count(*) AS BIGINT) AS logins
FROM user_logs WHERE action = 'login' GROUP BY user_id
