SELECT row_key, store_table, col_name, written_at,
       [left(cell_text, n) FOR n IN range(17) IF strlen(left(cell_text, n)) <= 16][-1] AS cell_text,
       coalesce(strlen(cell_text) > 16, false) AS was_cut
FROM store_cells
