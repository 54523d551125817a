SELECT * EXCLUDE (day_case, month_start) FROM (${chain_rows})
