WITH month_ends AS (SELECT last_day(fecha) AS month_end FROM (${season_days}) UNION SELECT DATE '2023-09-30')
SELECT month_end, s.sucursal, i.id_seccion, count(*) AS item_count, CAST(sum(s.stock_units) AS BIGINT) AS stock_units,
       coalesce(sum(s.stock_units * c.unit_cost), 0) AS stock_value,
       count(*) FILTER (c.unit_cost IS NULL) AS uncosted_items,
       count(*) FILTER (s.stock_units < 0) AS negative_items
FROM (${stock_levels}) AS s
JOIN month_ends ON month_end BETWEEN s.since AND s.until
LEFT JOIN (${item_costs}) AS c ON c.codigo = s.codigo AND month_end BETWEEN c.since AND c.until
LEFT JOIN (${item_sections}) AS i ON i.codigo = s.codigo
GROUP BY ALL
