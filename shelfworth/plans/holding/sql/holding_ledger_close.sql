WITH seen AS MATERIALIZED (
    FROM (WITH closing(close_month) AS (VALUES (DATE '2024-01-01')) FROM (${results_at_close}))
    UNION ALL FROM (WITH closing(close_month) AS (VALUES (DATE '2024-02-01')) FROM (${results_at_close}))
    UNION ALL FROM (WITH closing(close_month) AS (VALUES (DATE '2024-03-01')) FROM (${results_at_close}))
),
changes AS (
    SELECT close_month, sucursal, id_seccion, month_start, sum(amount) AS amount
    FROM (
        FROM seen
        UNION ALL SELECT CAST(close_month + INTERVAL 1 MONTH AS DATE), sucursal, id_seccion, month_start, -amount FROM seen
    )
    WHERE close_month <= DATE '2024-03-01'
    GROUP BY ALL
)
SELECT close_month, sucursal, id_seccion, month_start, account,
       CAST(greatest(amount * side, 0) AS DECIMAL(38, 2)) AS debit,
       CAST(greatest(-amount * side, 0) AS DECIMAL(38, 2)) AS credit
FROM changes, (VALUES ('inventory', 1), ('holding_result', -1)) AS accounts(account, side)
WHERE amount <> 0
