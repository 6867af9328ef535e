SELECT amfi_code, f.scheme_name, f.fund_house, return_3yr_pct, benchmark_3yr_pct,
       round(return_3yr_pct - benchmark_3yr_pct, 2) AS excess_return_pct
FROM performance_clean JOIN dim_fund f USING (amfi_code)
WHERE return_3yr_pct > benchmark_3yr_pct
