SELECT * FROM {view_headlines over merged_lines}
