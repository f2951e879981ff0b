WITH numbers AS (
    SELECT market_code, channel, trade_date, seq, min(received_at) AS received_at,
           lag(seq, 1, 0) OVER (PARTITION BY market_code, channel, trade_date ORDER BY seq) AS earlier
    FROM (SELECT market_code, channel, trade_date, seq, received_at FROM tick_orders
          UNION ALL
          SELECT market_code, channel, trade_date, seq, received_at FROM tick_trades)
    WHERE seq >= 1
    GROUP BY market_code, channel, trade_date, seq)
SELECT market_code, channel, trade_date, earlier + 1 AS first_missing, seq - 1 AS last_missing,
       seq - earlier - 1 AS missing_count, received_at AS next_received_at
FROM numbers WHERE seq > earlier + 1
