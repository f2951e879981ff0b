SELECT *, [if(isfinite(f), f, 0) FOR f IN [f1, f2, f3, f4, f5, f6, f7, f8]] AS x FROM factor_rows
