WITH snapshots AS (${stock_levels})
SELECT s.sucursal, s.codigo, s.since AS fecha_stock, p.since AS previous_day, s.stock_units,
       CAST(p.stock_units + coalesce(sum(m.net_units), 0) AS BIGINT) AS expected_units,
       s.stock_units - expected_units AS difference
FROM snapshots AS s
JOIN snapshots AS p ON p.sucursal = s.sucursal AND p.codigo = s.codigo AND p.until = s.since - 1
LEFT JOIN (${daily_net_units}) AS m
    ON m.sucursal = s.sucursal AND m.codigo = s.codigo AND m.fecha > p.since AND m.fecha <= s.since
GROUP BY s.sucursal, s.codigo, s.since, p.since, s.stock_units, p.stock_units
HAVING difference <> 0
