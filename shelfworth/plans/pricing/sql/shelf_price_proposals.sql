WITH prices AS (
    SELECT *, CASE WHEN costo > 0 THEN CAST(precio_minorista * 100 AS BIGINT) * 100 // CAST(costo * 100 AS BIGINT) END AS percent
    FROM (${item_amounts})
),
daily AS (
    SELECT d.codigo, d.fecha, costo, precio_minorista, percent
    FROM (
        SELECT codigo, fecha FROM (SELECT DISTINCT codigo FROM prices)
        JOIN (${season_days}) ON fecha <= DATE '2024-03-31'
    ) AS d
    ASOF JOIN prices AS p ON p.codigo = d.codigo AND p.fecha <= d.fecha
),
usual AS (SELECT codigo, quantile_disc(percent, 0.5) AS usual_percent FROM daily GROUP BY codigo),
sales AS (
    SELECT codigo, CAST(sum(quantity) AS BIGINT) AS units, CAST(sum(quantity) FILTER (quantity > 100) AS BIGINT) AS bulk
    FROM (${attributed_sale_lines})
    WHERE fecha BETWEEN DATE '2024-03-04' AND DATE '2024-03-31'
    GROUP BY codigo
)
SELECT codigo, costo, precio_minorista, percent AS current_percent, usual_percent,
       round(costo * usual_percent * 0.01, 2) AS proposed_price,
       coalesce(units, 0) AS units_sold,
       CAST((proposed_price - precio_minorista) * units_sold AS DECIMAL(38, 2)) AS margin_forgone,
       coalesce(bulk, 0) AS bulk_units, precio_minorista NOT BETWEEN costo * 0.5 AND costo * 4 AS is_doubtful
FROM daily
JOIN usual USING (codigo)
LEFT JOIN sales USING (codigo)
WHERE fecha = DATE '2024-03-31' AND percent * 100 <= usual_percent * 95
