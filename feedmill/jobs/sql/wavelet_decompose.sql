WITH RECURSIVE steps AS (
    SELECT sid, run_start, 0 AS step_no, list(x::DOUBLE ORDER BY n) AS approx, []::DOUBLE[] AS detail
    FROM ({{run_samples}}) GROUP BY sid, run_start
    UNION ALL
    SELECT sid, run_start, step_no + 1,
           [(approx[i] + coalesce(approx[i + 1], approx[i])) / sqrt(2) FOR i IN range(1, len(approx) + 1, 2)],
           [(approx[i] - coalesce(approx[i + 1], approx[i])) / sqrt(2) FOR i IN range(1, len(approx) + 1, 2)]
    FROM steps WHERE step_no = 0 OR len(approx) > 1)
SELECT sid, run_start, step_no, 'detail' AS band, generate_subscripts(detail, 1) - 1 AS k, unnest(detail) AS coefficient
FROM steps
UNION ALL
SELECT sid, run_start, step_no, 'approx', 0, approx[1] FROM steps WHERE step_no > 0 AND len(approx) = 1
