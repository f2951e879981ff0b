SELECT row_key, col_name, cell_text FROM store_cells WHERE store_table = 'assets'
QUALIFY row_number() OVER (PARTITION BY row_key, col_name ORDER BY written_at DESC) = 1
