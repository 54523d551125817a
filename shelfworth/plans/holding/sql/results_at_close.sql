-- The chain's results from the quarter's first day, as the close of the month in closing(close_month) saw them.
WITH cutoff AS (SELECT close_month + INTERVAL 1 MONTH + INTERVAL 6 HOURS FROM closing),
early_movements AS (FROM movimientos WHERE fecha_carga < (FROM cutoff)),
early_prices AS (FROM costos WHERE fecha_carga < (FROM cutoff)),
early_stock AS (FROM existencias WHERE fecha_carga < (FROM cutoff)),
runs AS (SELECT 1 AS run, sucursal, DATE '2024-01-01' AS first_day, last_day((FROM closing)) AS last_day FROM sucursales)
SELECT (FROM closing) AS close_month, sucursal, id_seccion, CAST(date_trunc('month', fecha_stock) AS DATE) AS month_start,
       sum(resultado_por_tenencia) AS amount
FROM (
    WITH movimientos AS (FROM early_movements), costos AS (FROM early_prices), existencias AS (FROM early_stock)
    FROM (${rows_of_runs})
)
LEFT JOIN (${item_sections}) USING (codigo)
GROUP BY sucursal, id_seccion, month_start
