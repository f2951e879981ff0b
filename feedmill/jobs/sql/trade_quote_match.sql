WITH quotes AS (
    SELECT symbol AS quoted_symbol, snap_id, quoted_at, bid_prices[1] AS bid, ask_prices[1] AS ask
    FROM quote_snapshots JOIN securities USING (sym_id) JOIN ({{cleaned_quotes}}) USING (snap_id)
    WHERE bid > 0 AND ask > 0)
SELECT * EXCLUDE (quoted_symbol), price - (bid::DOUBLE + ask) / 2 AS mid_distance
FROM (SELECT DISTINCT market_code, channel, trade_date, seq, symbol, price, {{exchange_time}} AS event_time FROM tick_trades)
LEFT JOIN quotes ON symbol = quoted_symbol AND quoted_at::DATE = event_time::DATE AND quoted_at <= event_time
QUALIFY row_number() OVER (PARTITION BY market_code, channel, trade_date, seq ORDER BY quoted_at DESC, snap_id DESC) = 1
