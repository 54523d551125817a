SELECT sucursal, codigo_articulo, fecha, count(*) AS movements, count(*) - count(units) AS unreadable,
       CAST(sum(units) AS BIGINT) AS net_units
FROM (${distinct_movements})
WHERE sucursal IS NOT NULL AND codigo_articulo IS NOT NULL AND fecha IS NOT NULL
GROUP BY ALL
