SELECT * EXCLUDE (total_stock), TIMESTAMP '2024-01-15 12:00:00' AS updated_datetime FROM positions
