SELECT market_code, channel, trade_date, seq, symbol, price, buy_order_id, received_at,
       list_reduce(list(price::DOUBLE) OVER (PARTITION BY trade_date, symbol ORDER BY packed_time, market_code, channel, seq),
                   lambda average, latest: 0.9 * average + 0.1 * latest) AS average_price
FROM (SELECT DISTINCT * FROM tick_trades WHERE symbol IS NOT NULL)
