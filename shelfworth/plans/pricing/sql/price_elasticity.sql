WITH weeks AS (
    SELECT codigo, CAST(date_trunc('week', fecha) AS DATE) + 3 AS thursday, ln(sum(quantity)) AS y
    FROM (${regular_sale_lines})
    GROUP BY ALL
),
observed AS (
    SELECT w.codigo, y, ln(p.precio_minorista / p.costo) AS x
    FROM weeks AS w
    JOIN (${pricing_barcodes}) AS k ON k.codigo = w.codigo
    ASOF JOIN (${daily_prices}) AS p ON p.barras = k.barras AND p.fecha_vigencia_desde <= w.thursday
    WHERE p.costo > 0 AND p.precio_minorista BETWEEN 0.5 * p.costo AND 4 * p.costo
),
centred AS (
    SELECT codigo, x - avg(x) OVER (PARTITION BY codigo) AS dx, y - avg(y) OVER (PARTITION BY codigo) AS dy FROM observed
)
SELECT id_seccion, count(*) AS observations, count(DISTINCT codigo) AS item_count,
       CASE WHEN sum(dx * dx) >= 0.001 THEN sum(dx * dy) / sum(dx * dx) END AS elasticity
FROM centred
LEFT JOIN (${item_sections}) USING (codigo)
GROUP BY id_seccion
