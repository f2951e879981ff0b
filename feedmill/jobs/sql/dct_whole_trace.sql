WITH trace AS MATERIALIZED (
    SELECT sid, x, row_number() OVER (PARTITION BY sid ORDER BY ts) - 1 AS n, count(*) OVER (PARTITION BY sid) AS size
    FROM ({{run_samples}}))
SELECT sid, bin.n AS k, size AS sample_count,
       sqrt(if(bin.n = 0, 1, 2) / size) * sum(s.x * cos(pi() * (2 * s.n + 1) * bin.n / (2 * size))) AS coefficient
FROM trace s JOIN trace bin USING (sid, size)
GROUP BY sid, bin.n, size
