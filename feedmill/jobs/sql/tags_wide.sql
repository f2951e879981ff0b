WITH kept AS (
    SELECT *, regexp_extract(tag, '^[^.]*\.[^.]*') AS unit, string_split(tag, '.')[3] AS point
    FROM tag_readings
    WHERE read_at IS NOT NULL AND regexp_full_match(tag, '[^.]*\.[^.]*\.(temp|speed|running|mode)')
    QUALIFY row_number() OVER (PARTITION BY tag, read_at ORDER BY reading_id DESC) = 1)
SELECT unit, read_at,
       max({{number:value_text}}) FILTER (point = 'temp') AS temp_value,
       max(quality) FILTER (point = 'temp') AS temp_quality,
       max({{integer:value_text}}) FILTER (point = 'speed') AS speed_value,
       max(quality) FILTER (point = 'speed') AS speed_quality,
       max({{boolean:value_text}}) FILTER (point = 'running') AS running_value,
       max(quality) FILTER (point = 'running') AS running_quality,
       max(value_text) FILTER (point = 'mode') AS mode_value,
       max(quality) FILTER (point = 'mode') AS mode_quality
FROM kept GROUP BY unit, read_at
