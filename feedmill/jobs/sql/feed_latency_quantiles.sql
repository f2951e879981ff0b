-- Exact percentiles. The job's sketch equals them while a line has fewer than 2,500 ticks.
WITH ticks AS (
    SELECT DISTINCT market_code, channel, trade_date, seq, packed_time, received_at FROM tick_orders
    UNION ALL
    SELECT DISTINCT market_code, channel, trade_date, seq, packed_time, received_at FROM tick_trades
), latencies AS (
    SELECT *, epoch_us(received_at) - epoch_us({{exchange_time}}) AS latency FROM ticks)
SELECT market_code, channel, trade_date, count(*) AS tick_count, min(latency) AS min_us, max(latency) AS max_us,
       avg(latency) AS mean_us,
       list(latency ORDER BY latency)[ceil(0.50 * count(*))::BIGINT] AS p50_us,
       list(latency ORDER BY latency)[ceil(0.95 * count(*))::BIGINT] AS p95_us,
       list(latency ORDER BY latency)[ceil(0.99 * count(*))::BIGINT] AS p99_us
FROM latencies WHERE latency IS NOT NULL
GROUP BY market_code, channel, trade_date
