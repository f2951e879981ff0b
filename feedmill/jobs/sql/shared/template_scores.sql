WITH run AS MATERIALIZED ({{run_samples}}),
terms AS (
    SELECT *, unnest([5, 8]) AS period FROM (SELECT *, unnest(range(32)) AS j FROM run) WHERE j <= n AND n - j + 32 <= size
), channels AS (
    SELECT sid, period, ts - j * INTERVAL 10 MILLISECOND AS ts, if(ends_with(sid, 'Z'), 2, 1) AS weight,
           if(min(x) = max(x), 0, corr(x, exp(-j / 12) * sin(2 * pi() * j / period))) AS correlation
    FROM terms GROUP BY 1, 2, 3)
SELECT sid[:-2] AS station, period, ts, count(*)::INT AS channel_count, sum(weight * correlation) / sum(weight) AS score
FROM channels GROUP BY ALL
