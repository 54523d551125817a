WITH runs(run, sucursal, first_day, last_day) AS (
    VALUES (1, '01', DATE '2024-01-01', DATE '2024-03-31'),
           (2, '02', DATE '2024-01-01', DATE '2024-03-31'),
           (3, '01', DATE '2024-02-01', DATE '2024-02-14'),
           (4, '01', DATE '2024-02-01', DATE '2024-02-14')
)
SELECT * FROM (${table_after_runs})
