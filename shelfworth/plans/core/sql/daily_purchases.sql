SELECT sucursal, codigo, fecha, CAST(sum(quantity) AS BIGINT) AS units_bought
FROM (${distinct_movements})
WHERE tipo_movimiento = 'COMPRA' AND quantity > 0 AND sucursal IS NOT NULL AND codigo IS NOT NULL AND fecha IS NOT NULL
GROUP BY ALL
