SELECT amfi_code, scheme_name, fund_house, plan, expense_ratio_pct,
       row_number() OVER (ORDER BY expense_ratio_pct, scheme_name NULLS LAST, amfi_code) AS list_no
FROM dim_fund
WHERE expense_ratio_pct < 1
