SELECT * FROM tag_readings
