WITH texts AS (
    SELECT archivo, nro_linea, len(fields) = len(names) AS fits,
           fields[list_position(names, 'barras')] AS barcode,
           fields[list_position(names, 'fecha_vigencia_desde')] AS day,
           fields[list_position(names, 'costo')] AS cost,
           fields[list_position(names, 'precio_minorista')] AS retail,
           fields[list_position(names, 'precio_mayorista')] AS wholesale
    FROM (${price_list_fields})
    WHERE is_data
),
checked AS (
    SELECT *,
           CASE
               WHEN NOT fits THEN 'field_count'
               WHEN barcode IS NULL THEN 'barcode'
               WHEN (length(day) = 10 AND CAST(TRY_CAST(day AS DATE) AS VARCHAR) = day) IS NOT TRUE THEN 'date'
               WHEN cost IS NULL OR NOT list_bool_and(
                   list_transform([cost, retail, wholesale], lambda text: regexp_full_match(text, '[0-9]{1,10}(\.[0-9]{1,2})?'))
               ) THEN 'amount'
               ELSE 'ok'
           END AS status
    FROM texts
)
SELECT archivo, nro_linea, status,
       CASE WHEN status = 'ok' THEN barcode END AS barras,
       CASE WHEN status = 'ok' THEN CAST(day AS DATE) END AS fecha_vigencia_desde,
       CASE WHEN status = 'ok' THEN CAST(cost AS DECIMAL(12, 2)) END AS costo,
       CASE WHEN status = 'ok' THEN CAST(retail AS DECIMAL(12, 2)) END AS precio_minorista,
       CASE WHEN status = 'ok' THEN CAST(wholesale AS DECIMAL(12, 2)) END AS precio_mayorista
FROM checked
