SELECT * FROM (
    SELECT trade_date, symbol, packed_time, bids[1][1] AS bid_price, bids[1][2] AS bid_qty,
           asks[1][1] AS ask_price, asks[1][2] AS ask_qty
    FROM ({{full_books}}))
WINDOW w AS (PARTITION BY trade_date, symbol ORDER BY packed_time)
QUALIFY bid_price IS DISTINCT FROM lag(bid_price) OVER w OR bid_qty IS DISTINCT FROM lag(bid_qty) OVER w
     OR ask_price IS DISTINCT FROM lag(ask_price) OVER w OR ask_qty IS DISTINCT FROM lag(ask_qty) OVER w
