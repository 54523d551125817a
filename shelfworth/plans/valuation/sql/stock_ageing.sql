SELECT sucursal, id_seccion,
       CASE WHEN age >= 180 THEN 180 WHEN age >= 90 THEN 90 ELSE age // 30 * 30 END AS min_age_days,
       count(DISTINCT codigo) AS item_count, CAST(sum(layer_units) AS BIGINT) AS stock_units,
       coalesce(sum(layer_units * purchase_cost), 0) AS purchase_value,
       coalesce(sum(unrealized_gain), 0) AS unrealized_gain
FROM (SELECT *, DATE '2024-03-31' - purchase_day AS age FROM (${fifo_closing_layers}))
LEFT JOIN (${item_sections}) USING (codigo)
GROUP BY ALL
