{{arrival_index}}
FROM (SELECT DISTINCT * FROM tick_orders)
