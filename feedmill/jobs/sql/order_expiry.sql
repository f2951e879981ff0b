SELECT trade_date, order_id, symbol, make_timestamp(expired_time) AS expired_at, open_quantity
FROM (SELECT * REPLACE (150000000 AS packed_time) FROM ({{order_steps}}))
WHERE until IS NULL AND is_open AND expired_time > 0 AND expired_time < epoch_us({{exchange_time}})
