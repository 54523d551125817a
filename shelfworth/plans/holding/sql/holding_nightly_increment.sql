-- Adding days night by night ends in the table of a single run.
SELECT * FROM (${branch_holding_run})
