SELECT sucursal, codigo, max(fecha_stock) AS last_day, arg_max(existencia, fecha_stock) AS balance,
       min(fecha_stock) FILTER (existencia < 0) AS first_negative_day
FROM (${stock_ledger_rebuild})
GROUP BY ALL
