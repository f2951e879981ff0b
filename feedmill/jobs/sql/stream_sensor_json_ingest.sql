{{sensor_json_rows}}
