SELECT trade_date, symbol, min(price) AS min_price, max(price) AS max_price,
       min(quantity) AS min_quantity, max(quantity) AS max_quantity
FROM tick_trades WHERE symbol IS NOT NULL
GROUP BY ALL
