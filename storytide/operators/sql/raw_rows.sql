-- The rows to promote.
SELECT * FROM bronze
