WITH uses AS (
    SELECT *, unnest({{json_list:d.spares}}) AS spare
    FROM (SELECT DISTINCT collection, line, d FROM ({{documents}}))
    WHERE {{json_text:d.status}} = 'done')
SELECT collection, coalesce({{json_text:d.site}}, '') AS site, {{json_text:spare.sku}} AS sku, count(*) AS use_count,
       count(DISTINCT line) AS document_count, coalesce(sum({{json_integer:spare.units}}), 0)::BIGINT AS total_units,
       max({{json_number:d.cost}}) AS max_cost
FROM uses WHERE json_type(spare.sku) = 'VARCHAR'
GROUP BY ALL
