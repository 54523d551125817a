SELECT sucursal, id_seccion, CAST(date_trunc('month', fecha) AS DATE) AS month_start,
       CAST(sum(quantity) AS BIGINT) AS units_sold,
       CAST(coalesce(sum(quantity) FILTER (price IS NULL OR costo IS NULL), 0) AS BIGINT) AS unpriced_units,
       coalesce(sum(quantity * price) FILTER (costo IS NOT NULL), 0) AS revenue,
       coalesce(sum(quantity * (price - costo)), 0) AS margin,
       CAST(coalesce(sum(quantity) FILTER (price < costo), 0) AS BIGINT) AS below_cost_units
FROM (${priced_sale_lines})
GROUP BY ALL
