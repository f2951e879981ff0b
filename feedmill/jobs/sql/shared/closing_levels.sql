SELECT trade_date, symbol, is_sell, price, sum(open_quantity)::BIGINT AS aggregate_qty, count(*) AS order_count
FROM ({{order_steps}})
WHERE until IS NULL AND is_visible
GROUP BY ALL
