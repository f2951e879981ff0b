SELECT msg_type, CASE market_code WHEN 1 THEN 'sh' WHEN 2 THEN 'sz' ELSE market_code::VARCHAR END AS market, trade_date,
       count(*) AS row_count, count(*) - count(DISTINCT (channel, seq)) AS repeat_count,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM ({{receipts}}) GROUP BY ALL
