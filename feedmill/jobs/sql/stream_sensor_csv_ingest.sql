{{sensor_csv_rows}}
