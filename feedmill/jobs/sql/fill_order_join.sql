WITH fills AS (
    SELECT market_code, channel, trade_date, seq, unnest([false, true]) AS is_sell,
           unnest([buy_order_id, sell_order_id]) AS order_id, price AS fill_price, quantity AS fill_quantity
    FROM (SELECT DISTINCT * FROM tick_trades)
), adds AS (
    SELECT * FROM tick_orders WHERE op = 0 AND symbol IS NOT NULL AND quantity > 0 AND price >= 0
    QUALIFY row_number() OVER (PARTITION BY trade_date, order_id ORDER BY packed_time, market_code, channel, seq) = 1)
SELECT f.*, a.seq IS NOT NULL AS matched, a.price AS order_price, a.quantity AS order_quantity,
       a.packed_time AS order_time
FROM fills f LEFT JOIN adds a ON a.trade_date = f.trade_date AND a.order_id = f.order_id
