WITH RECURSIVE links AS MATERIALIZED (${item_links}),
reached AS (
    SELECT DISTINCT codigo, codigo AS relative FROM articulos
    UNION
    SELECT r.codigo, l.relative FROM reached AS r JOIN links AS l ON l.codigo = r.relative
)
SELECT r.codigo, min(r.relative) AS family_code, count(DISTINCT r.relative) AS family_items,
       count(DISTINCT a.barras) FILTER (trim(a.barras, ' ') <> '') AS family_barcodes
FROM reached AS r
JOIN articulos AS a ON a.codigo = r.relative
GROUP BY r.codigo
