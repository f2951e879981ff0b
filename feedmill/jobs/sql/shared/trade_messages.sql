SELECT DISTINCT 'trades/' || market_code AS topic, channel AS msg_partition, symbol AS msg_key,
       to_json(struct_pack(trade_date, seq, price, quantity, buy_order_id, sell_order_id))::VARCHAR AS payload
FROM tick_trades
