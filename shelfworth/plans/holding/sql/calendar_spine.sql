SELECT a.codigo, a.barras, d.fecha FROM (${active_items}) AS a, (${quarter_days}) AS d
