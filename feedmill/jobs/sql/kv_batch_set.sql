SELECT msg_key AS store_key, payload AS store_value, sent_at AS set_at
FROM broker_messages WHERE msg_key IS NOT NULL AND payload IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY msg_key ORDER BY sent_at DESC, topic DESC, msg_partition DESC, msg_offset DESC) = 1
