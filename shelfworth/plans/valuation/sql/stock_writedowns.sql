WITH prices AS (
    SELECT * FROM (${item_amounts})
    WHERE fecha <= DATE '2024-03-31'
    QUALIFY fecha = max(fecha) OVER (PARTITION BY codigo)
)
SELECT sucursal, codigo, stock_units, costo AS unit_cost,
       round(CASE WHEN canal = 'MAYORISTA' THEN precio_mayorista ELSE precio_minorista END * 0.95, 2) AS realizable_value,
       CAST(stock_units * (unit_cost - realizable_value) AS DECIMAL(38, 2)) AS writedown,
       costo <= 0 OR CASE WHEN canal = 'MAYORISTA' THEN precio_mayorista ELSE precio_minorista END * 2 < costo AS is_doubtful
FROM (${stock_levels})
JOIN sucursales USING (sucursal)
JOIN prices USING (codigo)
WHERE DATE '2024-03-31' BETWEEN since AND until AND stock_units > 0 AND realizable_value < costo
