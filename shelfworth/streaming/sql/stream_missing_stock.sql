SELECT sucursal, codigo, fecha, CASE WHEN delay_days IS NULL THEN 'missing' ELSE 'late' END AS status, delay_days
FROM (${daily_net_units})
LEFT JOIN (
    SELECT sucursal, codigo, fecha_stock AS fecha, CAST(CAST(min(fecha_carga) AS DATE) - fecha_stock AS INTEGER) AS delay_days
    FROM existencias
    GROUP BY sucursal, codigo, fecha_stock
) USING (sucursal, codigo, fecha)
WHERE delay_days IS NULL OR delay_days > 1
