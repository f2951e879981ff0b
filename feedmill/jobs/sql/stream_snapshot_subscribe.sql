SELECT snap_id, CASE kind WHEN 'stock' THEN 'snapshot' WHEN 'bond' THEN 'bond_snapshot' ELSE 'fund_snapshot' END AS data_type,
       market, symbol, phase, quoted_at, clean.last_price, clean.turnover, clean.volume, clean.num_trades,
       {{ladder:bid_prices}}, {{ladder:bid_qtys}}, {{ladder:ask_prices}}, {{ladder:ask_qtys}}
FROM quote_snapshots JOIN securities USING (sym_id) JOIN ({{cleaned_quotes}}) clean USING (snap_id)
WHERE market IN ('sh', 'sz') AND kind IN ('stock', 'bond', 'etf')
