-- Overlapping price ranges of one service and user (DuckDB SQL).
SELECT a.pricing_id AS pricing_id_a, b.pricing_id AS pricing_id_b, a.service_id, a.user_id
FROM pricing a JOIN pricing b
  ON a.service_id = b.service_id AND a.user_id IS NOT DISTINCT FROM b.user_id AND a.pricing_id < b.pricing_id
WHERE (a.valid_till IS NULL OR a.valid_till > a.valid_from)
  AND (b.valid_till IS NULL OR b.valid_till > b.valid_from)
  AND (a.valid_till IS NULL OR b.valid_from < a.valid_till)
  AND (b.valid_till IS NULL OR a.valid_from < b.valid_till)
