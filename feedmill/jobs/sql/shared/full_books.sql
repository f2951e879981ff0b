-- All levels of both sides, best first, at every time at which any level changed.
WITH levels AS MATERIALIZED (
    SELECT *, coalesce(lead(packed_time::BIGINT) OVER (
        PARTITION BY trade_date, symbol, is_sell, price ORDER BY packed_time), 9999999999) AS until
    FROM ({{level_changes}}))
SELECT t.trade_date, t.symbol, t.packed_time,
       coalesce(list([price, aggregate_qty, order_count] ORDER BY price DESC)
                FILTER (NOT is_sell AND order_count > 0), []) AS bids,
       coalesce(list([price, aggregate_qty, order_count] ORDER BY price)
                FILTER (is_sell AND order_count > 0), []) AS asks
FROM (SELECT DISTINCT trade_date, symbol, packed_time FROM levels) t
JOIN levels l ON l.trade_date = t.trade_date AND l.symbol = t.symbol
             AND l.packed_time <= t.packed_time AND t.packed_time < l.until
GROUP BY t.trade_date, t.symbol, t.packed_time
