WITH judged AS (
    SELECT documented.column_name AS documented_name, cells.column_name AS stored_name,
           data_type, cell,
           cell IS NOT NULL AND NOT CASE data_type
               WHEN 'Decimal' THEN cell SIMILAR TO ' *[+-]?\d+(\.\d+)? *'
               WHEN 'Integer' THEN cell SIMILAR TO ' *[+-]?\d+(\.0+)? *'
               WHEN 'Time' THEN cell SIMILAR TO ' *([01]\d|2[0-3])(:[0-5]\d){2} *'
               WHEN 'Date' THEN cell SIMILAR TO ' *\d{4}-\d\d-\d\d *'
                   AND NOT contains(cell, '0000') AND try_cast(cell AS DATE) IS NOT NULL
               ELSE true END AS is_bad
    FROM field_dictionary documented
    FULL JOIN raw_cells cells ON lower(documented.column_name) = lower(cells.column_name)
)
SELECT coalesce(documented_name, stored_name) AS column_name, data_type,
       CASE WHEN stored_name IS NULL THEN 'missing'
            WHEN documented_name IS NULL THEN 'undocumented'
            ELSE 'matched' END AS status,
       if(status = 'matched', count(*) - count(cell), NULL) AS null_rows,
       if(status = 'matched', count(*) FILTER (is_bad), NULL) AS bad_rows,
       min(cell) FILTER (is_bad) AS first_bad_value
FROM judged
GROUP BY documented_name, stored_name, data_type
