-- The listed branches' sale lines with their section, and the list price and cost in force.
SELECT s.*, i.id_seccion, p.costo,
       CASE WHEN b.canal = 'MAYORISTA' THEN p.precio_mayorista ELSE p.precio_minorista END AS price
FROM (${sale_lines}) AS s
JOIN sucursales AS b ON b.sucursal = s.sucursal
LEFT JOIN (${item_sections}) AS i ON i.codigo = s.codigo
LEFT JOIN (${pricing_barcodes}) AS k ON k.codigo = s.codigo
ASOF LEFT JOIN (${daily_prices}) AS p ON p.barras = k.barras AND p.fecha_vigencia_desde <= s.fecha
WHERE s.fecha IS NOT NULL
