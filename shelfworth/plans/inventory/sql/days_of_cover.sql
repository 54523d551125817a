SELECT s.sucursal, s.codigo, d.fecha AS week_end, s.stock_units,
       CAST(coalesce(sum(v.quantity), 0) AS BIGINT) AS units_sold,
       CASE WHEN units_sold > 0 THEN 28 * greatest(s.stock_units, 0) / units_sold END AS cover_days
FROM (${stock_levels}) AS s
JOIN (${quarter_days}) AS d ON d.fecha BETWEEN s.since AND s.until
LEFT JOIN (${sale_lines}) AS v
    ON v.sucursal = s.sucursal AND v.codigo = s.codigo AND v.fecha BETWEEN d.fecha - 27 AND d.fecha
WHERE isodow(d.fecha) = 7
GROUP BY s.sucursal, s.codigo, d.fecha, s.stock_units
