WITH runs(run, sucursal, first_day, last_day) AS (VALUES (1, '01', DATE '2024-01-01', DATE '2024-03-31'))
SELECT * EXCLUDE (run) FROM (${rows_of_runs})
