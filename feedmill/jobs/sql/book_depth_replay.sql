WITH best AS (SELECT * REPLACE (bids[1:10] AS bids, asks[1:10] AS asks) FROM ({{full_books}}))
SELECT trade_date, symbol, packed_time,
       [l[1] FOR l IN bids] AS bid_prices, [l[2] FOR l IN bids] AS bid_qtys, [l[3] FOR l IN bids] AS bid_counts,
       [l[1] FOR l IN asks] AS ask_prices, [l[2] FOR l IN asks] AS ask_qtys, [l[3] FOR l IN asks] AS ask_counts
FROM best
WINDOW w AS (PARTITION BY trade_date, symbol ORDER BY packed_time)
QUALIFY bids <> coalesce(lag(bids) OVER w, []) OR asks <> coalesce(lag(asks) OVER w, [])
