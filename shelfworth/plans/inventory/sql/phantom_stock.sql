WITH sales AS (FROM (${attributed_sale_lines}) WHERE quantity > 0 AND fecha BETWEEN DATE '2024-01-01' AND DATE '2024-03-31'),
stock AS (FROM (${stock_levels}) JOIN (${quarter_days}) ON fecha BETWEEN since AND until),
sellers AS (
    SELECT sucursal, codigo, count(DISTINCT fecha) AS selling_days, min(fecha) AS first_sale, max(fecha) AS last_sale
    FROM sales
    GROUP BY ALL
),
outs AS (SELECT sucursal, codigo, max(fecha) AS last_out FROM stock WHERE stock_units <= 0 GROUP BY ALL),
silences AS (
    SELECT sucursal, codigo, last_sale, count(*) FILTER (fecha > greatest(last_sale, last_out)) AS silent_days,
           any_value(selling_days) / (count(*) FILTER (fecha BETWEEN first_sale AND last_sale) + 1) AS selling_share
    FROM sellers
    JOIN (SELECT DISTINCT sucursal, fecha FROM sales) USING (sucursal)
    LEFT JOIN outs USING (sucursal, codigo)
    WHERE selling_days >= 5
    GROUP BY ALL
)
SELECT s.sucursal, s.codigo, stock_units, stock_units * c.unit_cost AS stock_value, last_sale, silent_days,
       selling_share, pow(1 - selling_share, silent_days) AS chance
FROM stock AS s
JOIN silences USING (sucursal, codigo)
LEFT JOIN (${item_costs}) AS c ON c.codigo = s.codigo AND s.fecha BETWEEN c.since AND c.until
WHERE s.fecha = DATE '2024-03-31' AND stock_units > 0 AND chance < 0.01
