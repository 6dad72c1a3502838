-- The stored deliveries table read back: the input rows.
SELECT * FROM deliveries
