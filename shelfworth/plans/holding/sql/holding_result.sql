SELECT * EXCLUDE (day_case) FROM (${branch_rows})
