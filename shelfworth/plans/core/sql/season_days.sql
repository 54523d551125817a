-- Every trading day since the opening stock count.
SELECT CAST(day AS DATE) AS fecha
FROM generate_series(DATE '2023-10-01', DATE '2024-04-30', INTERVAL 1 DAY) AS days(day)
