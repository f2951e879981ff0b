SELECT market_code, channel, trade_date, count(*) FILTER (seq = place) AS released_through, max(seq) AS highest_seq,
       count(*) FILTER (seq > place) AS held_count, max(seq) - count(*) AS missing_count, max(seq) > count(*) AS blocked
FROM (SELECT *, row_number() OVER (PARTITION BY market_code, channel, trade_date ORDER BY seq) AS place
      FROM (SELECT DISTINCT market_code, channel, trade_date, seq FROM ({{merged_ticks}}) WHERE seq >= 1))
GROUP BY market_code, channel, trade_date
