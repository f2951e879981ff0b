WITH resting AS MATERIALIZED (SELECT * FROM ({{order_steps}}) WHERE until IS NULL AND is_open)
SELECT b.trade_date, b.order_id, b.symbol, b.price, b.open_quantity, count(*) AS sell_count,
       sum(s.open_quantity)::BIGINT AS sell_quantity, min(s.price) AS lowest_sell_price
FROM resting b JOIN resting s ON s.trade_date = b.trade_date AND s.symbol = b.symbol
WHERE s.is_sell AND NOT b.is_sell AND (b.price >= s.price OR b.price = 0 OR s.price = 0)
GROUP BY ALL
