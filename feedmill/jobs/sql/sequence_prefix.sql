SELECT * FROM ({{merged_ticks}})
WHERE seq >= 1
QUALIFY seq = dense_rank() OVER (PARTITION BY market_code, channel, trade_date ORDER BY seq)
