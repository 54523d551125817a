WITH months AS (
    SELECT sucursal, id_seccion, codigo, CAST(date_trunc('month', fecha) AS DATE) AS month_start,
           CAST(sum(quantity) AS BIGINT) AS units, sum(quantity * price) AS revenue, sum(quantity * costo) AS cost
    FROM (${priced_sale_lines})
    WHERE price IS NOT NULL AND costo IS NOT NULL AND fecha BETWEEN DATE '2023-10-01' AND DATE '2024-04-30'
    GROUP BY ALL
),
pairs AS (
    SELECT sucursal, coalesce(n.id_seccion, o.id_seccion) AS id_seccion, month_start,
           coalesce(o.revenue - o.cost, 0) AS old_margin, coalesce(n.revenue - n.cost, 0) AS new_margin,
           coalesce(n.units > 0 AND o.units > 0, false) AS sold_in_both,
           (n.units - o.units) * old_margin / o.units AS by_volume,
           (n.revenue * o.units - o.revenue * n.units) / o.units AS by_price,
           (o.cost * n.units - n.cost * o.units) / o.units AS by_cost
    FROM months AS n
    FULL JOIN (SELECT * REPLACE (CAST(month_start + INTERVAL 1 MONTH AS DATE) AS month_start) FROM months) AS o
        USING (sucursal, codigo, month_start)
)
SELECT sucursal, id_seccion, month_start, sum(old_margin) AS previous_margin,
       coalesce(sum(by_volume) FILTER (sold_in_both), 0) AS volume_effect,
       coalesce(sum(by_price) FILTER (sold_in_both), 0) AS price_effect,
       coalesce(sum(by_cost) FILTER (sold_in_both), 0) AS cost_effect,
       coalesce(sum(new_margin - old_margin) FILTER (NOT sold_in_both), 0) AS range_effect,
       sum(new_margin) AS margin
FROM pairs
WHERE month_start BETWEEN DATE '2023-11-01' AND DATE '2024-04-01'
GROUP BY ALL
