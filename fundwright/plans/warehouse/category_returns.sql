SELECT f.category, count(*) AS scheme_count, round(avg(return_1yr_pct), 2) AS average_1yr_return_pct,
       round(avg(return_3yr_pct), 2) AS average_3yr_return_pct, round(avg(return_5yr_pct), 2) AS average_5yr_return_pct
FROM performance_clean JOIN dim_fund f USING (amfi_code)
GROUP BY f.category
