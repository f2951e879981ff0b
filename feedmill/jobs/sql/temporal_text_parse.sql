WITH kinds(col_name, pattern, missing_date, has_date, has_time) AS (VALUES
    ('t:date', '\d{4}\.\d\d\.\d\d|\d{8}', '', true, false),
    ('t:month', '\d{4}\.\d\d|\d{6}', '', true, false),
    ('t:minute', '\d\d:\d\d|\d{4}', '20000101', false, true),
    ('t:second', '\d\d:\d\d:\d\d|\d{6}', '20000101', false, true),
    ('t:time', '\d\d:\d\d:\d\d\.\d{3}|\d{9}', '20000101', false, true),
    ('t:nanotime', '\d\d:\d\d:\d\d\.\d{9}|\d{15}', '20000101', false, true),
    ('t:datetime', '\d{4}\.\d\d\.\d\d[T ]\d\d:\d\d:\d\d|\d{14}', '', true, true),
    ('t:timestamp', '\d{4}\.\d\d\.\d\d[T ]\d\d:\d\d:\d\d\.\d{3}|\d{17}', '', true, true),
    ('t:nanotimestamp', '\d{4}\.\d\d\.\d\d[T ]\d\d:\d\d:\d\d\.\d{9}|\d{23}', '', true, true)
), padded AS (
    SELECT *, CASE WHEN regexp_full_match(cell_text, pattern) THEN rpad(
        missing_date || regexp_replace(cell_text, '\D', '', 'g') || if(col_name = 't:month', '01', ''), 23, '0') END AS d
    FROM store_cells LEFT JOIN kinds USING (col_name) WHERE store_table = 'timings'
), checked AS (
    SELECT *, CASE WHEN d[1:4] <> '0000' AND d[9:10] < '24' AND d[11:12] < '60' AND d[13:14] < '60'
                   THEN try_strptime(d[1:8], '%Y%m%d')::DATE END AS day
    FROM padded)
SELECT row_key, col_name, written_at, day IS NOT NULL AS parsed, CASE WHEN has_date THEN day END AS day_value,
       CASE WHEN has_time AND day IS NOT NULL
            THEN (d[9:10]::BIGINT * 60 + d[11:12]::BIGINT) * 60000000000 + d[13:23]::BIGINT END AS nanos_of_day
FROM checked
