-- Prices of known services with names and whether in force on 2024-03-15 (DuckDB SQL).
SELECT p.pricing_id, p.service_id, s.name AS service_name, p.user_id,
       coalesce(u.first_name, '') || ' ' || coalesce(u.last_name, '') AS user_name,
       p.unit, p.price, p.valid_from, p.valid_till,
       (p.valid_from < TIMESTAMP '2024-03-15 00:00:00'
        AND (p.valid_till IS NULL OR p.valid_till > TIMESTAMP '2024-03-15 00:00:00')) AS is_active
FROM pricing p JOIN services s ON p.service_id = s.service_id
LEFT JOIN users u ON u.user_id = p.user_id
