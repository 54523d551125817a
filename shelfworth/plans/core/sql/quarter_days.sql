-- Every day of the quarter being closed.
SELECT CAST(day AS DATE) AS fecha
FROM generate_series(DATE '2024-01-01', DATE '2024-03-31', INTERVAL 1 DAY) AS days(day)
