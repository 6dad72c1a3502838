-- Deliveries unchanged (no row breaks rule valid_id).
SELECT * FROM deliveries
