SELECT * FROM (${sale_lines}) WHERE sucursal IS NOT NULL AND codigo IS NOT NULL AND fecha IS NOT NULL
