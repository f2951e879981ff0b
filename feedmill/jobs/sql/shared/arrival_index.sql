SELECT market_code, channel, trade_date, seq, received_at,
       CASE WHEN received_at >= TIMESTAMP '2024-03-04 09:30:00' THEN row_number() OVER (
           PARTITION BY market_code, channel, received_at::DATE, received_at >= TIMESTAMP '2024-03-04 09:30:00'
           ORDER BY received_at, trade_date, seq) - 1 END AS daily_index
