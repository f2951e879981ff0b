SELECT sid, run_start, k, 100 * k / size AS frequency_hz, re, im, sqrt(re * re + im * im) AS magnitude
FROM ({{run_bins}}) WHERE 2 * k <= size
