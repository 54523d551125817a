-- The holding rows of every run in runs(run, sucursal, first_day, last_day).
WITH prices AS (${previous_cost})
FROM (${rows_at_prices})
