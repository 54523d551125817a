WITH days_out AS (
    SELECT sucursal, codigo, fecha, stock_units,
           fecha - CAST(row_number() OVER (PARTITION BY sucursal, codigo ORDER BY fecha) AS INTEGER) AS spell
    FROM (${stock_levels})
    JOIN (${season_days}) ON fecha BETWEEN since AND until
    WHERE stock_units <= 0
)
SELECT sucursal, codigo, min(fecha) AS first_day, max(fecha) AS last_day, CAST(count(*) AS INTEGER) AS days_out,
       min(stock_units) AS lowest_stock, max(fecha) = DATE '2024-04-30' AS still_out
FROM days_out
GROUP BY sucursal, codigo, spell
