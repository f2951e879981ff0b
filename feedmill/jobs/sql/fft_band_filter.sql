-- The response is i f / (a + i b), with a = 1 - f * f / 20 and b = 21 f / 20.
WITH bins AS MATERIALIZED (
    SELECT *, 100 * if(2 * k <= size, k, k - size) / size AS f, 1 - f * f / 20 AS a, 21 * f / 20 AS b,
           f * (b * re - a * im) / (a * a + b * b) AS passed_re, f * (a * re + b * im) / (a * a + b * b) AS passed_im
    FROM ({{run_bins}}))
SELECT sid, ts, x AS amplitude,
       avg(passed_re * cos(2 * pi() * (n * k % size) / size) - passed_im * sin(2 * pi() * (n * k % size) / size))
           AS filtered
FROM ({{run_samples}}) JOIN bins USING (sid, run_start, size)
GROUP BY sid, ts, x
