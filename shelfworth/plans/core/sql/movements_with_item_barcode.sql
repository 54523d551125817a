SELECT m.*, a.barras
FROM (${scoped_movements}) AS m
JOIN (${active_items}) AS a ON a.codigo = m.codigo_articulo
