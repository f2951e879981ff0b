WITH cells AS (
    SELECT *, regexp_replace(cell_text, '^(\d{4})(\d\d)(\d\d)$', '\1.\2.\3') || 'T00:00:00.000' AS since,
           regexp_replace(replace(cell_text, ' ', 'T'), '^(\d{4})(\d\d)(\d\d)(\d\d)(\d\d)(\d\d)(\d{3})$',
                          '\1.\2.\3T\4:\5:\6.\7') AS seen
    FROM ({{asset_cells}}))
SELECT row_key, max(cell_text) FILTER (col_name = 'cf:name') AS name,
       max({{boolean:cell_text}}) FILTER (col_name = 'cf:active') AS active,
       max(try_cast({{integer:cell_text}} AS INT)) FILTER (col_name = 'cf:slots') AS slots,
       max({{number:cell_text}}) FILTER (col_name = 'cf:weight') AS weight,
       max(({{stamp:since}})::DATE) FILTER (col_name = 'cf:since') AS since_date,
       max({{stamp:seen}}) FILTER (col_name = 'cf:seen') AS seen_at
FROM cells GROUP BY row_key
