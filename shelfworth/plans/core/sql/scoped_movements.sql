SELECT codigo_barra, codigo_articulo, cantidad_movimiento, fecha, multiplicador_stock
FROM movimientos
WHERE sucursal = '01' AND fecha BETWEEN DATE '2024-01-01' AND DATE '2024-03-31'
