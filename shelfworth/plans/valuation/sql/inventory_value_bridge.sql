WITH month_ends AS (${month_end_valuation}),
amounts AS (
    SELECT sucursal, month_end + 1 AS fecha, 'opening' AS part, stock_value AS amount FROM month_ends
    UNION ALL
    SELECT sucursal, month_end, 'closing', stock_value FROM month_ends
    UNION ALL
    SELECT m.sucursal, m.fecha, 'movement', m.units * c.unit_cost
    FROM (${distinct_movements}) AS m
    JOIN (${item_costs}) AS c ON c.codigo = m.codigo AND m.fecha BETWEEN c.since AND c.until
    UNION ALL
    SELECT s.sucursal, c.fecha, 'holding', s.stock_units * (c.new_cost - c.old_cost)
    FROM (${cost_changes}) AS c
    JOIN (${stock_levels}) AS s ON s.codigo = c.codigo AND c.fecha - 1 BETWEEN s.since AND s.until
)
SELECT sucursal, CAST(date_trunc('month', fecha) AS DATE) AS month_start,
       coalesce(sum(amount) FILTER (part = 'opening'), 0) AS opening_value,
       coalesce(sum(amount) FILTER (part = 'movement'), 0) AS movement_value,
       coalesce(sum(amount) FILTER (part = 'holding'), 0) AS holding_result,
       coalesce(sum(CASE WHEN part = 'closing' THEN amount ELSE -amount END), 0) AS unexplained,
       coalesce(sum(amount) FILTER (part = 'closing'), 0) AS closing_value
FROM (SELECT sucursal, fecha FROM sucursales, (${season_days}))
LEFT JOIN amounts USING (sucursal, fecha)
GROUP BY ALL
