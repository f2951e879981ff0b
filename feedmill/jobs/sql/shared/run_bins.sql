WITH run AS MATERIALIZED ({{run_samples}})
SELECT sid, run_start, size, bin.n AS k, sum(s.x * cos(2 * pi() * (s.n * bin.n % size) / size)) AS re,
       -sum(s.x * sin(2 * pi() * (s.n * bin.n % size) / size)) AS im
FROM run s JOIN run bin USING (sid, run_start, size)
GROUP BY sid, run_start, size, bin.n
