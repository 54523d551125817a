SELECT sucursal, codigo, fecha, coalesce(quantity, 0) AS quantity
FROM (${distinct_movements})
WHERE tipo_movimiento = 'VENTA'
