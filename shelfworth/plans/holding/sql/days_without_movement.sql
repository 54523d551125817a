SELECT *
FROM (${calendar_spine}) AS s
WHERE NOT EXISTS (SELECT 1 FROM movimientos AS m WHERE m.sucursal = '01' AND m.codigo_articulo = s.codigo AND m.fecha = s.fecha)
