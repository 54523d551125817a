WITH results AS (
    SELECT sucursal, month_start, codigo, sum(resultado_por_tenencia) AS holding_result,
           CASE WHEN holding_result > 0 THEN 'gain' ELSE 'loss' END AS side
    FROM (${chain_rows})
    GROUP BY sucursal, month_start, codigo
    HAVING holding_result <> 0
)
SELECT sucursal, month_start, side,
       CAST(row_number() OVER (board ORDER BY abs(holding_result) DESC, codigo) AS INTEGER) AS place,
       codigo, holding_result, holding_result / sum(holding_result) OVER board AS side_share
FROM results
WINDOW board AS (PARTITION BY sucursal, month_start, side)
QUALIFY place <= 10
