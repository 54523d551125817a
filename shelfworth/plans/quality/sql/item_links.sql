SELECT DISTINCT a.codigo, b.codigo AS relative
FROM articulos AS a
JOIN articulos AS b ON b.barras = a.barras AND b.codigo <> a.codigo
WHERE trim(a.barras, ' ') <> ''
