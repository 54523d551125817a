SELECT codigo, barras, id_seccion, id_departamento, id_grupo, id_rubro
FROM articulos
WHERE enganchado = '0'
