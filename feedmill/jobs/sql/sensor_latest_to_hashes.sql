WITH measurements AS (
    SELECT *, unnest(['temperature', 'humidity', 'voltage']) AS field_name,
           unnest([temperature, humidity, voltage]) AS field_value
    FROM (SELECT * FROM ({{sensor_csv_rows}}) UNION ALL SELECT * FROM ({{sensor_json_rows}})))
SELECT 'sensor:' || hardware_id AS hash_key, field_name, field_value, ts AS measured_at
FROM measurements WHERE hardware_id IS NOT NULL AND ts IS NOT NULL AND field_value IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY hardware_id, field_name
                           ORDER BY ts DESC, topic DESC, msg_partition DESC, msg_offset DESC, row_no DESC) = 1
