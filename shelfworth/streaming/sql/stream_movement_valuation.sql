SELECT id_movimiento, sucursal, codigo_articulo, fecha, units, unit_cost,
       CAST(units * unit_cost AS DECIMAL(38, 2)) AS movement_value
FROM (${distinct_movements}) AS m
LEFT JOIN (${item_costs}) AS c ON c.codigo = m.codigo AND m.fecha BETWEEN c.since AND c.until
