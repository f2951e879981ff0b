SELECT market_code, channel, trade_date, seq, packed_time, received_at, 'order' AS msg_type FROM tick_orders
UNION ALL
SELECT market_code, channel, trade_date, seq, packed_time, received_at, 'trade' FROM tick_trades
