SELECT market_code, channel,
       CASE WHEN trade_date BETWEEN 10101 AND 99991231 THEN try_strptime(printf('%08d', trade_date), '%Y%m%d')::DATE END
           AS trade_day,
       seq, symbol, (price::DECIMAL(19, 0) * 0.001)::DECIMAL(22, 3) AS unit_price, quantity::DOUBLE AS quantity
FROM tick_orders
