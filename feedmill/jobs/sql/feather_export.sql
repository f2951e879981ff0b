SELECT * FROM tick_trades
