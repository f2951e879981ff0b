SELECT 'trades/' || market_code || '/' || channel AS topic, n // 100 AS batch_no, count(*)::INT AS row_count,
       string_agg(concat(trade_date, ',', seq, ',', symbol, ',', price::DECIMAL(19, 0) * 0.001, ',', quantity, ';'), ''
                  ORDER BY n) AS payload
FROM (SELECT *, row_number() OVER (PARTITION BY market_code, channel ORDER BY trade_date, seq) - 1 AS n
      FROM (SELECT DISTINCT * FROM tick_trades))
GROUP BY ALL
