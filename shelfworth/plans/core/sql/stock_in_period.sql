SELECT * FROM (${stock_snapshots}) WHERE fecha_stock BETWEEN DATE '2024-01-01' AND DATE '2024-03-31'
