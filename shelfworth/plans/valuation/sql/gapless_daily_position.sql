WITH costs AS (${item_costs})
SELECT s.sucursal, s.codigo, d.fecha, coalesce(m.net_units, 0) AS net_units, s.stock_units, today.unit_cost,
       CAST(s.stock_units * (tomorrow.unit_cost - today.unit_cost) AS DECIMAL(38, 2)) AS holding_result
FROM (${stock_levels}) AS s
JOIN (${quarter_days}) AS d ON d.fecha BETWEEN s.since AND s.until
JOIN costs AS today ON today.codigo = s.codigo AND d.fecha BETWEEN today.since AND today.until
JOIN costs AS tomorrow ON tomorrow.codigo = s.codigo AND d.fecha + 1 BETWEEN tomorrow.since AND tomorrow.until
LEFT JOIN (${daily_net_units}) AS m ON m.sucursal = s.sucursal AND m.codigo = s.codigo AND m.fecha = d.fecha
