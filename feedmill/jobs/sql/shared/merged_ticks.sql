SELECT market_code, channel, trade_date, seq, 'order' AS msg_type, symbol, packed_time, op,
       CASE WHEN cond_bits & 1 = 1 THEN 1 ELSE 2 END AS side,
       CASE WHEN cond_bits & 1 = 1 THEN order_id END AS buy_order_id,
       CASE WHEN cond_bits & 1 = 0 THEN order_id END AS sell_order_id, price, quantity
FROM tick_orders
UNION
SELECT market_code, channel, trade_date, seq, 'trade', symbol, packed_time, NULL,
       CASE WHEN bs_flag IN (66, 49) THEN 1 WHEN bs_flag IN (83, 50) THEN 2 ELSE bs_flag END,
       buy_order_id, sell_order_id, price, quantity
FROM tick_trades
