SELECT symbol, count(rises) AS class_count, avg(((x[1] > 2 * x[2])::INT = rises)::INT) AS accuracy,
       count(y) AS regress_count, avg((0.8 * x[1] - x[2] - y) ** 2) AS mse,
       CASE WHEN count(DISTINCT y) > 1 THEN 1 - mse / var_pop(y) END AS r2
FROM (SELECT *, CASE WHEN isfinite(next_return) THEN next_return END AS y FROM ({{filled_factors}}))
WHERE symbol IS NOT NULL
GROUP BY symbol
