SELECT sucursal, fecha_stock, day_case, count(*) AS row_count, count(DISTINCT codigo) AS item_count,
       CAST(coalesce(sum(movimientos_agrupados), 0) AS BIGINT) AS net_units,
       coalesce(sum(total_unidades * costo_unitario), 0) AS stock_value,
       coalesce(sum(resultado_por_tenencia), 0) AS holding_result
FROM (${chain_rows})
GROUP BY ALL
