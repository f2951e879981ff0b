SELECT sid, ts, x AS amplitude,
       (approx + if(n % 2 = 0, 1, -1) * sign(detail) * greatest(abs(detail) - 20, 0)) / sqrt(2) AS denoised
FROM (SELECT *, (arg_min(x::DOUBLE, n) OVER pair + arg_max(x, n) OVER pair) / sqrt(2) AS approx,
             (arg_min(x::DOUBLE, n) OVER pair - arg_max(x, n) OVER pair) / sqrt(2) AS detail
      FROM ({{run_samples}}) WINDOW pair AS (PARTITION BY sid, run_start, n // 2))
