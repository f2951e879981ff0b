SELECT store_table, col_name, count(DISTINCT row_key) AS row_count, count(*) AS version_count,
       max(written_at) AS last_written_at
FROM store_cells GROUP BY ALL
