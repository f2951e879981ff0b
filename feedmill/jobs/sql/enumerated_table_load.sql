SELECT snap_id, symbol, coalesce(market, 'unknown') AS market, phase, nullif(volume, -9223372036854775808) AS volume,
       bid_prices, [nullif(q, -9223372036854775808) FOR q IN bid_qtys] AS bid_qtys,
       ask_prices, [nullif(q, -9223372036854775808) FOR q IN ask_qtys] AS ask_qtys
FROM quote_snapshots LEFT JOIN securities USING (sym_id)
