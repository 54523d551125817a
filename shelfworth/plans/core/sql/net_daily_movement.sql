SELECT a.codigo, a.barras, m.fecha, CAST(sum(m.units) AS BIGINT) AS movimientos_agrupados
FROM (${signed_movements}) AS m
JOIN (${active_items}) AS a ON a.codigo = m.codigo
WHERE m.sucursal = '01' AND m.fecha BETWEEN DATE '2024-01-01' AND DATE '2024-03-31'
GROUP BY ALL
