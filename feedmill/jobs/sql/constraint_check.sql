WITH sums AS (
    SELECT l_orderkey, count(*) AS terms, sum(l_quantity * p_retailprice) AS total
    FROM lineitem JOIN part ON p_partkey = l_partkey
    WHERE isfinite(l_quantity) AND isfinite(p_retailprice) GROUP BY l_orderkey)
SELECT o_orderkey AS constraint_id, CASE o_orderstatus WHEN 'F' THEN '<' WHEN 'O' THEN '>' ELSE '=' END AS sense,
       coalesce(terms, 0) AS term_count, coalesce(total, 0) AS lhs, o_totalprice AS rhs,
       CASE sense WHEN '<' THEN greatest(lhs - rhs, 0) WHEN '>' THEN greatest(rhs - lhs, 0) ELSE abs(lhs - rhs) END
           AS violation,
       violation <= 1e-6 AS satisfied
FROM orders LEFT JOIN sums ON l_orderkey = o_orderkey
WHERE isfinite(o_totalprice)
