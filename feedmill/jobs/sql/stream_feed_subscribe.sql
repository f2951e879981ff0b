SELECT data_type, if(market_code = 1, 'sh', 'sz') AS market, channel, trade_date, seq, symbol,
       CASE WHEN regexp_full_match(symbol, '[0-9]{1,9}') THEN symbol::INT END AS security_code,
       {{exchange_time}} AS event_time, price, quantity, received_at
FROM (SELECT 'order' AS data_type, * FROM tick_orders UNION BY NAME SELECT 'trade' AS data_type, * FROM tick_trades)
WHERE market_code = 2
   OR market_code = 1 AND symbol IN (SELECT symbol FROM securities WHERE market = 'sh' AND kind = 'stock')
