WITH visible AS MATERIALIZED (SELECT * FROM ({{order_steps}}) WHERE is_visible),
changes AS (
    SELECT trade_date, symbol, is_sell, price, packed_time,
           sum(direction * open_quantity)::BIGINT AS qty_change, sum(direction)::BIGINT AS count_change
    FROM (SELECT trade_date, symbol, is_sell, price, packed_time, open_quantity, 1 AS direction FROM visible
          UNION ALL
          SELECT trade_date, symbol, is_sell, price, until, open_quantity, -1 FROM visible WHERE until IS NOT NULL)
    GROUP BY ALL)
SELECT trade_date, symbol, is_sell, price, packed_time,
       (sum(qty_change) OVER w)::BIGINT AS aggregate_qty, (sum(count_change) OVER w)::BIGINT AS order_count,
       qty_change, count_change
FROM changes WHERE qty_change <> 0 OR count_change <> 0
WINDOW w AS (PARTITION BY trade_date, symbol, is_sell, price ORDER BY packed_time)
