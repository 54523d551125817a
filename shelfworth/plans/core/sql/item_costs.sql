-- An item's cost on every day from since to until.
SELECT codigo, since, coalesce(lead(since) OVER (PARTITION BY codigo ORDER BY since) - 1, DATE '9999-12-31') AS until, unit_cost
FROM (
    SELECT b.codigo, c.fecha_vigencia_desde AS since, arg_max(c.costo, c.id_costo_unificado) AS unit_cost
    FROM (${pricing_barcodes}) AS b
    JOIN costos AS c ON c.barras = b.barras
    WHERE c.costo IS NOT NULL AND c.fecha_vigencia_desde IS NOT NULL
    GROUP BY ALL
)
