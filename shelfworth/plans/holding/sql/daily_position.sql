SELECT * EXCLUDE (day_case) FROM (${positions_by_case})
