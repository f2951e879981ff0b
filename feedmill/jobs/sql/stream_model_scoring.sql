SELECT sample_id, list_dot_product(x, [1.2, -1.8, 0.3, 0.05, 0.002, -0.04, -0.0001, 0.1]) - 0.2 AS margin,
       (margin > 1e-9)::INT AS prediction,
       (8 - len([f FOR f IN [f1, f2, f3, f4, f5, f6, f7, f8] IF isfinite(f)]))::INT AS missing_count
FROM ({{filled_factors}})
