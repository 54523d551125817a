WITH paths AS (
    SELECT *
    FROM (${active_items})
    QUALIFY row_number() OVER (
        PARTITION BY codigo
        ORDER BY id_seccion NULLS FIRST, id_departamento NULLS FIRST, id_grupo NULLS FIRST, id_rubro NULLS FIRST
    ) = 1
)
SELECT month_start, CAST(depth AS INTEGER) AS depth,
       CASE WHEN depth >= 1 THEN id_seccion END AS id_seccion,
       CASE WHEN depth >= 2 THEN id_departamento END AS id_departamento,
       CASE WHEN depth >= 3 THEN id_grupo END AS id_grupo,
       CASE WHEN depth >= 4 THEN id_rubro END AS id_rubro,
       count(DISTINCT codigo) AS item_count,
       coalesce(sum(resultado_por_tenencia) FILTER (resultado_por_tenencia > 0), 0) AS gains,
       coalesce(sum(resultado_por_tenencia) FILTER (resultado_por_tenencia < 0), 0) AS losses,
       coalesce(sum(resultado_por_tenencia), 0) AS holding_result
FROM (${chain_rows}) JOIN paths USING (codigo), range(5) AS depths(depth)
GROUP BY ALL
