SELECT amfi_code, scheme_name, nav_date, nav
FROM nav_clean JOIN dim_fund USING (amfi_code)
QUALIFY row_number() OVER (PARTITION BY amfi_code ORDER BY nav_date DESC) = 1
