SELECT column_name, sum(n)::BIGINT AS total_rows,
       sum(if(cell IS NULL, n, 0))::BIGINT AS null_rows,
       sum(if(trim(cell, ' ') = '', n, 0))::BIGINT AS blank_rows,
       count(cell) AS distinct_values, max(length(cell))::INT AS max_length,
       first(cell ORDER BY cell IS NULL, n DESC, cell) AS top_value,
       max(if(cell IS NULL, 0, n)) AS top_rows
FROM (SELECT *, count(*) AS n FROM raw_cells GROUP BY ALL)
GROUP BY column_name
