SELECT row_key, string_agg(url_encode(col_name) || '=' || url_encode(cell_text), '&' ORDER BY col_name) AS query_string,
       count(*)::INT AS param_count
FROM ({{asset_cells}}) WHERE cell_text IS NOT NULL
GROUP BY row_key
