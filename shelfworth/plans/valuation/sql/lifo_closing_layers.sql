-- Each day's inflow occupies the places between the stock before and after it; a later, lower stock clears them.
WITH costs AS (${item_costs}),
flows AS (
    SELECT sucursal, codigo, fecha, net_units FROM (${daily_net_units})
    WHERE fecha BETWEEN DATE '2023-10-01' AND DATE '2024-03-31'
    UNION ALL
    SELECT sucursal, codigo, DATE '2023-09-30', stock_units FROM (${stock_levels})
    WHERE DATE '2023-09-30' BETWEEN since AND until
),
balances AS (SELECT *, sum(net_units) OVER (PARTITION BY sucursal, codigo ORDER BY fecha) AS balance FROM flows),
layers AS (
    SELECT b.sucursal, b.codigo, b.fecha AS inflow_day,
           CAST(min(later.balance) - greatest(b.balance - b.net_units, 0) AS BIGINT) AS layer_units
    FROM balances AS b
    JOIN balances AS later ON later.sucursal = b.sucursal AND later.codigo = b.codigo AND later.fecha >= b.fecha
    GROUP BY b.sucursal, b.codigo, b.fecha, b.balance, b.net_units
)
SELECT l.*, c.unit_cost AS inflow_cost,
       CAST(l.layer_units * (closing.unit_cost - c.unit_cost) AS DECIMAL(38, 2)) AS unrealized_gain
FROM layers AS l
LEFT JOIN costs AS c ON c.codigo = l.codigo AND l.inflow_day BETWEEN c.since AND c.until
LEFT JOIN (FROM costs WHERE DATE '2024-03-31' BETWEEN since AND until) AS closing ON closing.codigo = l.codigo
WHERE l.layer_units > 0
