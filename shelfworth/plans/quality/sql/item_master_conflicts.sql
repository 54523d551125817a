WITH usable AS (SELECT codigo, barras FROM articulos WHERE enganchado = '0' AND trim(barras, ' ') <> '')
SELECT *
FROM (
    SELECT codigo, 'odd_flag' AS problem, count(*) AS occurrences
    FROM articulos WHERE enganchado IS NULL OR enganchado NOT IN ('0', '1') GROUP BY codigo
    UNION ALL
    SELECT codigo, 'no_active_row', count(*)
    FROM articulos WHERE codigo NOT IN (SELECT codigo FROM articulos WHERE enganchado = '0') GROUP BY codigo
    UNION ALL
    SELECT codigo, 'no_barcode', count(*)
    FROM articulos WHERE enganchado = '0' AND (barras IS NULL OR trim(barras, ' ') = '') GROUP BY codigo
    UNION ALL
    SELECT codigo, 'several_barcodes', nullif(count(DISTINCT barras), 1) FROM usable GROUP BY codigo
    UNION ALL
    SELECT codigo, 'repeated_row', count(*) - count(DISTINCT barras) FROM usable GROUP BY codigo
    UNION ALL
    SELECT codigo, 'shared_barcode', count(DISTINCT barras)
    FROM usable AS u WHERE EXISTS (SELECT 1 FROM usable AS o WHERE o.barras = u.barras AND o.codigo <> u.codigo) GROUP BY codigo
    UNION ALL
    SELECT codigo, 'never_priced', count(DISTINCT barras) FROM usable ANTI JOIN costos USING (barras) GROUP BY codigo
)
WHERE occurrences > 0
