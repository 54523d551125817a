SELECT sucursal, codigo, fecha, CAST(coalesce(sum(units), 0) AS BIGINT) AS net_units
FROM (${distinct_movements})
WHERE sucursal IS NOT NULL AND codigo IS NOT NULL AND fecha IS NOT NULL
GROUP BY ALL
