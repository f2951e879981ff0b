SELECT trade_date, order_id, symbol, status, cond_bits, price, quantity, filled_quantity, cost
FROM ({{order_steps}}) WHERE until IS NULL
