WITH run AS MATERIALIZED ({{run_samples}})
SELECT sid, run_start, bin.n AS k, sum(s.x * sin(pi() * (s.n + 1) * (bin.n + 1) / (size + 1))) AS coefficient
FROM run s JOIN run bin USING (sid, run_start, size)
GROUP BY sid, run_start, bin.n
