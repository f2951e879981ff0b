SELECT trade_date, order_id, symbol, is_sell, price, open_quantity, row_number() OVER w AS queue_rank,
       (sum(open_quantity) OVER w - open_quantity)::BIGINT AS quantity_ahead
FROM ({{order_steps}})
WHERE until IS NULL AND is_open
WINDOW w AS (PARTITION BY trade_date, symbol, is_sell ORDER BY price <> 0, if(is_sell, price, -price), placed)
