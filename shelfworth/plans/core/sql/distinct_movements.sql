SELECT DISTINCT * FROM (${signed_movements})
