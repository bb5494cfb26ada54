-- One row per value of the extract, nulls included.
SELECT column_name, cell FROM pos_lines UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
