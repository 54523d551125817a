-- Each branch and day keeps the rows of the last run that had any.
SELECT * EXCLUDE (run, day_case)
FROM (${rows_of_runs})
QUALIFY run = max(run) OVER (PARTITION BY sucursal, fecha_stock)
