SELECT *, CASE WHEN value_type IN ('DOUBLE', 'INT') THEN 'analog' ELSE 'discrete' END AS signal_kind
FROM tag_readings WHERE value_type IN ('DOUBLE', 'INT', 'BOOL', 'STRING')
