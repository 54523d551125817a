SELECT codigo, min(barras) AS barras
FROM articulos
WHERE enganchado = '0' AND barras IS NOT NULL
GROUP BY codigo
