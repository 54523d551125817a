SELECT codigo, fecha_stock, CAST(existencia AS BIGINT) AS existencia FROM existencias WHERE sucursal = '01'
