SELECT codigo, min(id_seccion) AS id_seccion FROM articulos GROUP BY codigo
