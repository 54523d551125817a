SELECT codigo, nullif(barras, '') AS barras, nullif(id_seccion, '') AS id_seccion,
       nullif(id_departamento, '') AS id_departamento, nullif(id_grupo, '') AS id_grupo, nullif(id_rubro, '') AS id_rubro,
       nullif(enganchado, '') AS enganchado, nullif(descripcion, '') AS descripcion
FROM articulos
