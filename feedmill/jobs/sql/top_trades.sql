SELECT (row_number() OVER (ORDER BY amount DESC, trade_date, market_code, channel, seq))::INT AS place, *
FROM (SELECT DISTINCT market_code, channel, trade_date, seq, symbol,
             ((price::HUGEINT * quantity)::DECIMAL(34, 0) * 0.001)::DECIMAL(38, 3) AS amount
      FROM tick_trades)
QUALIFY place <= 100
