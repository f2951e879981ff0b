SELECT DISTINCT market_code, channel, trade_date, seq, order_id,
       cond_bits & 1 <> 0 AS is_buy, cond_bits & 2 <> 0 AS all_or_none, cond_bits & 4 <> 0 AS immediate_or_cancel,
       cond_bits & 8 <> 0 AS stop_loss, cond_bits & 16 <> 0 AS take_profit, cond_bits & 32 <> 0 AS trailing_stop,
       cond_bits & 64 <> 0 AS hidden, coalesce(price = 0, false) AS at_market,
       coalesce(symbol IS NOT NULL AND quantity > 0 AND price >= 0 AND (expired_time IS NULL OR expired_time >= 0)
                AND (cond_bits & 56 = 0 OR threshold_price > 0), false) AS is_valid
FROM tick_orders WHERE op = 0
