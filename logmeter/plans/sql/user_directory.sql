-- Users with non-secret columns only (DuckDB SQL).
SELECT user_id, email, first_name, last_name, organization, is_admin, is_verified, is_active, is_paying FROM users
