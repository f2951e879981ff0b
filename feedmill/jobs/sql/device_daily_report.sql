WITH days AS (
    SELECT hardware_id, ts::DATE AS report_day, count(*) AS reading_count, avg(temperature) AS mean_temperature,
           min(voltage) AS min_voltage
    FROM (SELECT * FROM ({{sensor_csv_rows}}) UNION ALL SELECT * FROM ({{sensor_json_rows}}))
    WHERE hardware_id IS NOT NULL AND ts IS NOT NULL GROUP BY 1, 2
), repairs AS (
    SELECT * FROM ({{repairs}}) WHERE doc_id IS NOT NULL AND device_id IS NOT NULL AND opened IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY object_key DESC, line_no DESC) = 1)
SELECT days.*, name AS asset_name, active, count(doc_id) AS repair_count, coalesce(sum(cost), 0) AS repair_cost
FROM days LEFT JOIN ({{assets}}) ON row_key = 'dev-' || hardware_id
          LEFT JOIN repairs ON device_id = hardware_id AND opened::DATE <= report_day
GROUP BY ALL
