WITH stock AS (SELECT *, min(since) OVER (PARTITION BY sucursal, codigo) AS first_count FROM (${stock_levels})),
sales AS (
    SELECT sucursal, codigo, max(fecha) AS last_sale
    FROM (${sale_lines})
    WHERE quantity > 0 AND fecha <= DATE '2024-03-31'
    GROUP BY ALL
)
SELECT s.sucursal, s.codigo, last_sale, CAST(DATE '2024-03-31' - coalesce(last_sale, first_count) AS INTEGER) AS idle_days,
       stock_units, CAST(stock_units * c.unit_cost AS DECIMAL(38, 2)) AS stock_value
FROM stock AS s
LEFT JOIN sales USING (sucursal, codigo)
LEFT JOIN (${item_costs}) AS c ON c.codigo = s.codigo AND DATE '2024-03-31' BETWEEN c.since AND c.until
WHERE DATE '2024-03-31' BETWEEN s.since AND s.until AND stock_units > 0 AND idle_days >= 60
