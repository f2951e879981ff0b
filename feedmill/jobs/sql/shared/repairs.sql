SELECT object_key, line_no, {{json_text:d._id}} AS doc_id, {{json_text:d.site}} AS site, {{json_text:d.status}} AS status,
       {{stamp:written}} AS opened, {{json_number:d.cost}} AS cost, {{json_integer:d.device.id}} AS device_id,
       {{json_text:d.device.model}} AS device_model,
       CASE WHEN json_type(d.spares) = 'ARRAY' THEN json_array_length(d.spares)::INT END AS spare_count
FROM (SELECT *, {{json_text:d.opened}} AS written FROM ({{documents}}))
WHERE collection = 'repairs' AND status IN ('done', 'open')
