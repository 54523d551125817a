-- The main branch's holding rows from only what had been loaded when the quarter was closed.
WITH early_movements AS (SELECT * FROM movimientos WHERE fecha_carga < TIMESTAMP '2024-04-01 06:00:00'),
early_prices AS (SELECT * FROM costos WHERE fecha_carga < TIMESTAMP '2024-04-01 06:00:00'),
early_stock AS (SELECT * FROM existencias WHERE fecha_carga < TIMESTAMP '2024-04-01 06:00:00')
FROM (
    WITH movimientos AS (FROM early_movements), costos AS (FROM early_prices), existencias AS (FROM early_stock)
    SELECT * FROM (${branch_holding_run})
)
