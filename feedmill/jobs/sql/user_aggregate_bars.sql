WITH trades AS (
    SELECT DISTINCT *, packed_time // 10000000 * 60 + packed_time // 100000 % 100 AS minute_of_day
    FROM tick_trades
    WHERE symbol IS NOT NULL AND quantity > 0 AND packed_time BETWEEN 0 AND 235959999
      AND packed_time // 100000 % 100 < 60 AND packed_time % 100000 < 60000)
SELECT trade_date, symbol, minute_of_day, count(*) AS trade_count, sum(quantity)::BIGINT AS volume,
       min(price) AS low_price, max(price) AS high_price, min(price) FILTER (holds_half) AS median_price
FROM (SELECT *, 2 * sum(quantity) OVER (bar ORDER BY price) >= sum(quantity) OVER bar AS holds_half
      FROM trades WINDOW bar AS (PARTITION BY trade_date, symbol, minute_of_day))
GROUP BY ALL
