SELECT market_code, channel, trade_date, seq, symbol, price, buy_order_id, received_at, row_number() OVER series AS trade_no,
       list_reduce(list(price::DOUBLE) OVER series, lambda average, latest: 0.9 * average + 0.1 * latest) AS average_price
FROM (SELECT DISTINCT * FROM tick_trades WHERE symbol IS NOT NULL)
WINDOW series AS (PARTITION BY trade_date, symbol ORDER BY packed_time, market_code, channel, seq)
