SELECT row_key, guid, count(guid) OVER (PARTITION BY guid) AS holder_count
FROM (SELECT row_key, CASE WHEN regexp_full_match(cell_text, '[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}')
                           THEN lower(cell_text) END AS guid
      FROM ({{asset_cells}}) WHERE col_name = 'cf:guid')
