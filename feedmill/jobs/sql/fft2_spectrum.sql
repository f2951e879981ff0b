WITH run AS MATERIALIZED (SELECT *, (size + 15) // 16 AS height FROM ({{run_samples}})),
terms AS (
    SELECT sid, run_start, cell, n, x, 2 * pi() * ((cell // 16) * (n // 16) / height + (cell % 16) * (n % 16) / 16) AS angle
    FROM run JOIN (SELECT sid, run_start, unnest(range(16 * height)) AS cell FROM run WHERE n = 0) USING (sid, run_start))
SELECT sid, run_start, (cell // 16)::INT AS u, (cell % 16)::INT AS v, sum(x * cos(angle)) AS re,
       -sum(x * sin(angle)) AS im, sum(if(n = cell, x, 0))::DOUBLE AS restored
FROM terms GROUP BY sid, run_start, cell
