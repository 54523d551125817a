WITH sales AS (
    SELECT sucursal, codigo, fecha, CAST(sum(quantity) AS BIGINT) AS units
    FROM (${sale_lines})
    WHERE sucursal IS NOT NULL AND fecha BETWEEN DATE '2023-10-01' AND DATE '2024-04-30'
    GROUP BY ALL
),
costed AS (
    SELECT s.*, arg_max(c.costo, (c.fecha_vigencia_desde, c.id_costo_unificado)) AS unit_cost,
           arg_max(c.costo, (c.fecha_vigencia_desde, c.id_costo_unificado))
               FILTER (CAST(c.fecha_carga AS DATE) <= s.fecha) AS known_cost
    FROM sales AS s
    JOIN (${pricing_barcodes}) AS b ON b.codigo = s.codigo
    JOIN costos AS c ON c.barras = b.barras AND c.fecha_vigencia_desde <= s.fecha AND c.costo IS NOT NULL
    GROUP BY ALL
)
SELECT sucursal, id_seccion, CAST(date_trunc('month', fecha) AS DATE) AS month_start, count(*) AS item_days,
       CAST(sum(units) AS BIGINT) AS units_sold, sum(units * known_cost) AS cost_as_known,
       sum(units * (unit_cost - known_cost)) AS margin_overstated
FROM costed
LEFT JOIN (${item_sections}) USING (codigo)
WHERE unit_cost <> known_cost
GROUP BY ALL
