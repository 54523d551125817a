-- Every line with its own fields and those of its file's header.
WITH split AS (
    SELECT *,
           list_transform(
               regexp_extract_all('|' || linea, '\|((?:[^|"]|"[^"]*(?:"|$))*)', 1),
               lambda field: nullif(trim(regexp_replace(field, '^"(.*)"$', '\1', 's'), ' '), '')
           ) AS fields
    FROM listas_precios
)
SELECT *, first(fields) OVER file AS names, linea <> '' AND linea <> first(linea) OVER file AS is_data
FROM split
WINDOW file AS (PARTITION BY archivo ORDER BY nro_linea)
