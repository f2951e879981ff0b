SELECT sid, run_start, max(ts) AS run_end, count(*) AS sample_count, min(x) AS min_amplitude, max(x) AS max_amplitude,
       max(gap) FILTER (n = 0) AS break_us
FROM ({{run_samples}})
GROUP BY sid, run_start
