SELECT *, CAST(round(value_days * 0.002, 2) AS DECIMAL(38, 2)) AS inflation_part, nominal_result - inflation_part AS real_result
FROM (
    SELECT sucursal, id_seccion, month_start,
           coalesce(sum(resultado_por_tenencia), 0) AS nominal_result,
           coalesce(sum(total_unidades * costo_unitario), 0) AS value_days
    FROM (${chain_rows})
    LEFT JOIN (${item_sections}) USING (codigo)
    GROUP BY ALL
)
