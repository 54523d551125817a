SELECT m.sucursal, m.codigo, m.fecha AS fecha_stock, m.net_units,
       CAST(coalesce(s.stock_units, 0) + sum(m.net_units) OVER so_far AS BIGINT) AS existencia
FROM (${daily_net_units}) AS m
LEFT JOIN (${stock_levels}) AS s
    ON s.sucursal = m.sucursal AND s.codigo = m.codigo AND DATE '2023-09-30' BETWEEN s.since AND s.until
WHERE m.fecha BETWEEN DATE '2023-10-01' AND DATE '2024-04-30'
WINDOW so_far AS (PARTITION BY m.sucursal, m.codigo ORDER BY m.fecha)
