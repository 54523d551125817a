WITH sales AS (SELECT sucursal, codigo, fecha, CAST(sum(quantity) AS BIGINT) AS sold FROM (${sale_lines}) GROUP BY ALL)
SELECT sucursal, id_seccion, coalesce(sum(sold * unit_cost), 0) AS cost_of_sales,
       sum(greatest(stock_units, 0) * unit_cost) / 91 AS average_value,
       cost_of_sales / nullif(average_value, 0) AS turns
FROM (${gapless_daily_position})
LEFT JOIN sales USING (sucursal, codigo, fecha)
LEFT JOIN (${item_sections}) USING (codigo)
GROUP BY sucursal, id_seccion
