SELECT *, count(*) AS copies FROM pos_lines GROUP BY ALL
