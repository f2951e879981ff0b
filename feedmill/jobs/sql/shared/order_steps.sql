-- Every order's rows applied one at a time; the result holds the rows that had an effect.
WITH RECURSIVE events AS MATERIALIZED (
    SELECT *, row_number() OVER (
        PARTITION BY trade_date, order_id ORDER BY packed_time, market_code, channel, seq, is_trade) AS n
    FROM (
        SELECT trade_date, order_id, packed_time, market_code, channel, seq, false AS is_trade,
               op, symbol, cond_bits, expired_time, price, quantity
        FROM tick_orders
        UNION
        SELECT trade_date, unnest([buy_order_id, sell_order_id]), packed_time, market_code, channel, seq, true,
               NULL, NULL, NULL, NULL, price, quantity
        FROM tick_trades)
    WHERE order_id IS NOT NULL
), states AS (
    SELECT trade_date, order_id, 0::BIGINT AS n, NULL::VARCHAR AS status, 0 AS event_no, NULL::INT AS packed_time,
           NULL::VARCHAR AS symbol, NULL::INT AS cond_bits, NULL::BIGINT AS expired_time, NULL::BIGINT AS price,
           NULL::BIGINT AS quantity, 0::BIGINT AS filled_quantity, 0::HUGEINT AS spent, false AS is_open,
           NULL::BIGINT[] AS placed
    FROM events WHERE n = 1
    UNION ALL
    SELECT s.trade_date, s.order_id, e.n,
           CASE WHEN s.event_no = 0 AND e.op = 0 AND e.symbol IS NOT NULL AND e.quantity > 0 AND e.price >= 0
                     THEN 'Accepted'
                WHEN NOT s.is_open THEN NULL
                WHEN e.op = 1 AND e.price >= 0 AND e.quantity > s.filled_quantity THEN 'Modified'
                WHEN e.op = 2 THEN 'Cancelled'
                WHEN e.is_trade AND e.quantity > 0
                     THEN if(s.filled_quantity + e.quantity >= s.quantity, 'Filled', 'PartialFilled')
           END AS effect,
           s.event_no + (effect IS NOT NULL)::INT, e.packed_time,
           if(effect = 'Accepted', e.symbol, s.symbol),
           if(effect = 'Accepted', e.cond_bits, s.cond_bits),
           if(effect = 'Accepted', e.expired_time, s.expired_time),
           if(effect IN ('Accepted', 'Modified'), e.price, s.price),
           if(effect IN ('Accepted', 'Modified'), e.quantity, s.quantity),
           s.filled_quantity + if(effect LIKE '%Filled', e.quantity, 0),
           s.spent + if(effect LIKE '%Filled', e.price::HUGEINT * e.quantity, 0),
           coalesce(effect NOT IN ('Cancelled', 'Filled'), s.is_open),
           if(effect IN ('Accepted', 'Modified'), [e.packed_time, e.market_code, e.channel, e.seq], s.placed)
    FROM states s JOIN events e ON e.trade_date = s.trade_date AND e.order_id = s.order_id AND e.n = s.n + 1
)
SELECT *, spent::DOUBLE / 1000 AS cost, cond_bits & 1 = 0 AS is_sell, quantity - filled_quantity AS open_quantity,
       is_open AND price > 0 AND cond_bits & 64 = 0 AS is_visible,
       lead(packed_time) OVER (PARTITION BY trade_date, order_id ORDER BY n) AS until
FROM states WHERE status IS NOT NULL
