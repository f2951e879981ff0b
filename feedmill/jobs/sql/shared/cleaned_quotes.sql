SELECT snap_id,
       CASE WHEN seconds BETWEEN -62135596800 AND 253402300799 THEN make_timestamp(seconds::BIGINT * 1000000) END
           AS quoted_at,
       CASE WHEN isfinite(last_price) AND last_price > -1.7976931348623157e308 THEN last_price END AS last_price,
       CASE WHEN isfinite(turnover) AND turnover::DOUBLE > -3.4028234663852886e38 THEN turnover END AS turnover,
       nullif(volume, -9223372036854775808) AS volume, nullif(num_trades, -2147483648) AS num_trades,
       nullif(halts, -32768) AS halts, nullif(trend, -128) AS trend
FROM (SELECT *, floor((datenum - 719529) * 86400 + 0.5) AS seconds FROM quote_snapshots)
