WITH terms AS (
    SELECT l_orderkey, CASE WHEN isfinite(l_quantity) THEN l_quantity * p_size END AS linear,
           CASE WHEN isfinite(l_discount) AND isfinite(s_acctbal) THEN l_discount * p_size * s_acctbal END AS quadratic
    FROM lineitem LEFT JOIN part ON p_partkey = l_partkey LEFT JOIN supplier ON s_suppkey = l_suppkey)
SELECT l_orderkey AS model_id, coalesce(sum(linear), 0) AS linear_value, coalesce(sum(quadratic), 0) AS quadratic_value,
       linear_value + quadratic_value AS objective,
       count(*) FILTER (linear IS NULL) + count(*) FILTER (quadratic IS NULL) AS skipped_terms
FROM terms GROUP BY l_orderkey
