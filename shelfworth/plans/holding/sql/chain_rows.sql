WITH runs AS (SELECT 1 AS run, sucursal, DATE '2024-01-01' AS first_day, DATE '2024-03-31' AS last_day FROM sucursales)
SELECT * EXCLUDE (run), CAST(date_trunc('month', fecha_stock) AS DATE) AS month_start FROM (${rows_of_runs})
