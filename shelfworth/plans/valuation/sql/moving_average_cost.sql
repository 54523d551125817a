WITH RECURSIVE purchases AS MATERIALIZED (
    SELECT p.sucursal, p.codigo, p.fecha, greatest(s.stock_units, 0) AS units_before, p.units_bought, c.unit_cost,
           row_number() OVER (PARTITION BY p.sucursal, p.codigo ORDER BY p.fecha) AS step
    FROM (${daily_purchases}) AS p
    JOIN (${item_costs}) AS c ON c.codigo = p.codigo AND p.fecha BETWEEN c.since AND c.until
    LEFT JOIN (${stock_levels}) AS s
        ON s.sucursal = p.sucursal AND s.codigo = p.codigo AND p.fecha - 1 BETWEEN s.since AND s.until
),
averages AS (
    SELECT *, CAST(unit_cost AS DOUBLE) AS average_cost FROM purchases WHERE step = 1
    UNION ALL
    SELECT p.*, (p.units_before * a.average_cost + p.units_bought * p.unit_cost) / (p.units_before + p.units_bought)
    FROM averages AS a
    JOIN purchases AS p ON p.sucursal = a.sucursal AND p.codigo = a.codigo AND p.step = a.step + 1
)
SELECT * EXCLUDE (step) FROM averages
