SELECT codigo, barras, fecha_stock, movimientos_agrupados, total_unidades, costo_unitario, costo_anterior,
       precio_actual_mayorista, precio_actual_minorista, day_case
FROM (${branch_rows})
