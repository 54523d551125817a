SELECT * FROM (${holding_result})
