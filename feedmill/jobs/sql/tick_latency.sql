SELECT DISTINCT * EXCLUDE (packed_time), {{exchange_time}} AS event_time,
       epoch_us(received_at) - epoch_us(event_time) AS latency_us
FROM ({{receipts}})
