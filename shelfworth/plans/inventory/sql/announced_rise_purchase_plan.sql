WITH announced AS (
    SELECT barras, costo AS announced_cost
    FROM (${price_list_load})
    WHERE status = 'ok' AND fecha_vigencia_desde > DATE '2024-04-30'
    QUALIFY row_number() OVER (PARTITION BY barras ORDER BY fecha_vigencia_desde DESC, archivo DESC, nro_linea DESC) = 1
),
sales AS (
    SELECT sucursal, codigo, CAST(sum(quantity) AS BIGINT) AS sold
    FROM (${sale_lines})
    WHERE fecha BETWEEN DATE '2024-04-03' AND DATE '2024-04-30'
    GROUP BY ALL
),
needs AS (
    SELECT sucursal, codigo, unit_cost, announced_cost, sold - greatest(stock_units, 0) AS needed_units,
           CAST(unit_cost * 100 AS HUGEINT) AS cents
    FROM sales
    JOIN sucursales USING (sucursal)
    JOIN (FROM (${item_costs}) WHERE DATE '2024-04-30' BETWEEN since AND until) USING (codigo)
    JOIN (${pricing_barcodes}) USING (codigo)
    JOIN announced USING (barras)
    LEFT JOIN (FROM (${stock_levels}) WHERE DATE '2024-04-30' BETWEEN since AND until) USING (sucursal, codigo)
    WHERE needed_units > 0 AND unit_cost > 0 AND announced_cost > unit_cost
),
ranked AS (
    SELECT *, row_number() OVER steepest AS place,
           sum(needed_units * cents) OVER (PARTITION BY sucursal) // 2
               - sum(needed_units * cents) OVER steepest + needed_units * cents AS cents_left
    FROM needs
    WINDOW steepest AS (
        PARTITION BY sucursal
        ORDER BY CAST(announced_cost * 100 AS HUGEINT) * 1000000000000 * 1000000000000 // cents DESC, codigo
    )
)
SELECT sucursal, codigo, unit_cost, announced_cost, needed_units, place,
       CAST(least(needed_units, greatest(cents_left, 0) // cents) AS BIGINT) AS order_units,
       CAST(order_units * (announced_cost - unit_cost) AS DECIMAL(38, 2)) AS expected_gain
FROM ranked
