SELECT trade_date, order_id, symbol, list(status ORDER BY event_no) AS states,
       list(packed_time ORDER BY event_no) AS packed_times, bool_and(is_open) AS is_open
FROM ({{order_steps}})
GROUP BY ALL
