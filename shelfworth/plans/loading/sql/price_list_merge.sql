WITH source AS (
    SELECT *
    FROM (${price_list_load})
    WHERE status = 'ok'
    QUALIFY row_number() OVER (PARTITION BY barras, fecha_vigencia_desde ORDER BY archivo DESC, nro_linea DESC) = 1
)
SELECT barras, fecha_vigencia_desde, coalesce(s.costo, t.costo) AS costo,
       coalesce(s.precio_minorista, t.precio_minorista) AS precio_minorista,
       coalesce(s.precio_mayorista, t.precio_mayorista) AS precio_mayorista,
       CASE
           WHEN t.id_costo_unificado IS NULL THEN 'inserted'
           WHEN s.archivo IS NULL THEN 'kept'
           WHEN s.costo IS DISTINCT FROM t.costo
               OR coalesce(s.precio_minorista, t.precio_minorista) IS DISTINCT FROM t.precio_minorista
               OR coalesce(s.precio_mayorista, t.precio_mayorista) IS DISTINCT FROM t.precio_mayorista THEN 'updated'
           ELSE 'confirmed'
       END AS outcome
FROM source AS s
FULL JOIN (${daily_prices}) AS t USING (barras, fecha_vigencia_desde)
