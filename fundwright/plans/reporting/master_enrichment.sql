SELECT p.* REPLACE (
    coalesce(f.scheme_name, p.scheme_name) AS scheme_name,
    coalesce(f.fund_house, p.fund_house) AS fund_house,
    coalesce(f.category, p.category) AS category,
    coalesce(f.plan, p.plan) AS plan
)
FROM performance_clean p LEFT JOIN dim_fund f USING (amfi_code)
