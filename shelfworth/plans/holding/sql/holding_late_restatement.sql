WITH old_rows AS MATERIALIZED (${rows_at_close}),
new_rows AS MATERIALIZED (${branch_holding_run}),
parts AS (
    SELECT *, 'removed' AS part FROM (FROM old_rows EXCEPT ALL FROM new_rows)
    UNION ALL SELECT *, 'added' FROM (FROM new_rows EXCEPT ALL FROM old_rows)
    UNION ALL SELECT *, 'old' FROM old_rows
    UNION ALL SELECT *, 'new' FROM new_rows
)
SELECT codigo, fecha_stock,
       count(*) FILTER (part = 'removed') AS rows_removed,
       count(*) FILTER (part = 'added') AS rows_added,
       coalesce(sum(resultado_por_tenencia) FILTER (part = 'old'), 0) AS old_result,
       coalesce(sum(resultado_por_tenencia) FILTER (part = 'new'), 0) AS new_result
FROM parts
GROUP BY ALL
HAVING rows_removed + rows_added > 0
