SELECT *, (epoch_us(ts) - epoch_us(run_start)) // 10000 AS n, count(*) OVER (PARTITION BY sid, run_start) AS size
FROM (SELECT *, max(ts) FILTER (gap IS DISTINCT FROM 10000) OVER (PARTITION BY sid ORDER BY ts) AS run_start
      FROM (SELECT sid, ts, max(amplitude) AS x, epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY sid ORDER BY ts)) AS gap
            FROM wave_samples WHERE ts IS NOT NULL AND amplitude IS NOT NULL
            GROUP BY sid, ts))
