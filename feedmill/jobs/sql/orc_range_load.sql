SELECT least(price // 10000 * 10000, 30000) AS range_start, market_code, channel, trade_date, seq, symbol, received_at,
       price, quantity
FROM tick_trades WHERE price >= 0 AND price < 50000
