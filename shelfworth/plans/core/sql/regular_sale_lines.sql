SELECT * FROM (${attributed_sale_lines}) WHERE quantity BETWEEN 1 AND 100
