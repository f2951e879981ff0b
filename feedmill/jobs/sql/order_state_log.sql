SELECT trade_date, order_id, event_no, packed_time, symbol, status, cond_bits, quantity, filled_quantity, cost
FROM ({{order_steps}})
