WITH slips AS (
    SELECT b.codigo, fecha_vigencia_desde AS slip_day, fecha_vigencia_desde + days_in_force AS corrected_on,
           costo - cost_before AS cost_error
    FROM (${cost_spike_reversals})
    JOIN (${pricing_barcodes}) AS b USING (barras)
),
held AS (
    SELECT p.*,
           CAST(coalesce(sum(stock_units) FILTER (slip_day - 1 BETWEEN since AND until), 0) AS BIGINT) AS units_at_slip,
           CAST(coalesce(sum(stock_units) FILTER (corrected_on - 1 BETWEEN since AND until), 0) AS BIGINT)
               AS units_at_correction
    FROM slips AS p
    LEFT JOIN (${stock_levels}) AS s ON s.codigo = p.codigo
    GROUP BY ALL
)
SELECT *, units_at_slip * cost_error AS false_result, false_result - units_at_correction * cost_error AS residue
FROM held
