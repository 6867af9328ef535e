SELECT amfi_code, (row_number() OVER (ORDER BY aum_crore DESC, amfi_code))::INT AS aum_rank,
       f.scheme_name, f.fund_house, aum_crore
FROM performance_clean JOIN dim_fund f USING (amfi_code)
QUALIFY aum_rank <= 5
