WITH changes AS (
    SELECT sucursal, codigo, fecha, tipo_movimiento AS kind, units FROM (${distinct_movements})
    WHERE tipo_movimiento IN ('VENTA', 'MERMA', 'AJUSTE') AND sucursal IS NOT NULL
    UNION ALL
    SELECT sucursal, codigo, fecha_stock, 'unexplained', difference FROM (${stock_reconciliation})
),
totals AS (
    SELECT m.sucursal, s.id_seccion, CAST(date_trunc('month', m.fecha) AS DATE) AS month_start,
           coalesce(sum(-units * unit_cost) FILTER (kind = 'VENTA'), 0) AS cost_of_sales,
           coalesce(sum(-units * unit_cost) FILTER (kind = 'MERMA'), 0) AS waste,
           coalesce(sum(-units * unit_cost) FILTER (kind = 'AJUSTE'), 0) AS adjustments,
           coalesce(sum(-units * unit_cost) FILTER (kind = 'unexplained'), 0) AS unexplained
    FROM changes AS m
    JOIN (${item_costs}) AS c ON c.codigo = m.codigo AND m.fecha BETWEEN c.since AND c.until
    JOIN (${item_sections}) AS s ON s.codigo = m.codigo
    WHERE m.fecha BETWEEN DATE '2023-10-01' AND DATE '2024-04-30'
    GROUP BY ALL
)
SELECT *, CASE WHEN cost_of_sales > 0 THEN CAST(waste + adjustments + unexplained AS DOUBLE) / cost_of_sales END AS shrink_rate
FROM totals
