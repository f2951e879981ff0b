WITH last_trades AS (
    SELECT trade_date, symbol, last(price ORDER BY packed_time, market_code, channel, seq) AS market_price
    FROM tick_trades WHERE quantity > 0 GROUP BY ALL)
SELECT trade_date, symbol, is_sell,
       (row_number() OVER (PARTITION BY trade_date, symbol, is_sell ORDER BY if(is_sell, price, -price)) - 1)::INT
           AS level_no,
       price, aggregate_qty, order_count, market_price
FROM ({{closing_levels}}) LEFT JOIN last_trades USING (trade_date, symbol)
QUALIFY level_no < 10
