SELECT * EXCLUDE (day_case) FROM (${positions_by_case}) WHERE day_case = 1
