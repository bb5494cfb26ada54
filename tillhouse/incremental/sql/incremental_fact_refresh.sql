SELECT * FROM {fact_sales over merged_lines}
