-- Every single unit is numbered and matched.
WITH flows AS (
    SELECT * FROM (${daily_net_units}) WHERE fecha BETWEEN DATE '2023-10-01' AND DATE '2024-04-30'
    UNION ALL
    SELECT sucursal, codigo, DATE '2023-09-30', stock_units
    FROM (${stock_levels})
    WHERE DATE '2023-09-30' BETWEEN since AND until AND stock_units > 0
),
units AS (
    SELECT sucursal, codigo, fecha, unit_cost, is_in,
           row_number() OVER (PARTITION BY sucursal, codigo, is_in ORDER BY fecha) AS unit_number
    FROM (
        SELECT f.*, c.unit_cost, net_units > 0 AS is_in, unnest(range(abs(net_units)))
        FROM flows AS f
        LEFT JOIN (${item_costs}) AS c ON c.codigo = f.codigo AND f.fecha BETWEEN c.since AND c.until
    )
)
SELECT o.sucursal, o.codigo, CAST(date_trunc('month', o.fecha) AS DATE) AS month_start,
       count(*) AS units_out, count(o.unit_cost - i.unit_cost) AS costed_units,
       coalesce(sum(i.unit_cost) FILTER (o.unit_cost IS NOT NULL), 0) AS fifo_cost,
       coalesce(sum(o.unit_cost - i.unit_cost), 0) AS realized_gain
FROM (SELECT * FROM units WHERE NOT is_in) AS o
LEFT JOIN (SELECT * FROM units WHERE is_in) AS i USING (sucursal, codigo, unit_number)
GROUP BY ALL
