CASE WHEN trade_date BETWEEN 10101 AND 99991231 AND packed_time BETWEEN 0 AND 235959999
      AND packed_time // 100000 % 100 < 60 AND packed_time % 100000 < 60000
     THEN try_strptime(printf('%08d %09d', trade_date, packed_time), '%Y%m%d %H%M%S%g') END
