WITH counts AS (
    SELECT 'dim_fund' AS table_name, unnest([
        ('not_null', 'fund_house', count(*) - count(fund_house)),
        ('not_null', 'scheme_name', count(*) - count(scheme_name)),
        ('not_null', 'category', count(*) - count(category)),
        ('not_null', 'sub_category', count(*) - count(sub_category)),
        ('not_null', 'plan', count(*) - count(plan)),
        ('primary_key', '*', count(*) - count(DISTINCT amfi_code))
    ]) AS finding FROM dim_fund
    UNION ALL SELECT 'fact_nav', unnest([
        ('check', 'nav', count(*) FILTER (nav <= 0)),
        ('primary_key', '*', count(*) - count(DISTINCT (amfi_code, nav_date)))
    ]) FROM nav_calendar_fill
    UNION ALL SELECT 'fact_transactions', unnest([
        ('not_null', 'investor_id', count(*) - count(investor_id)),
        ('not_null', 'amfi_code', count(*) - count(amfi_code)),
        ('not_null', 'state', count(*) - count(state)),
        ('not_null', 'city', count(*) - count(city)),
        ('check', 'amount_inr', count(*) FILTER (amount_inr <= 0)),
        ('primary_key', '*', count(*) - count(DISTINCT transaction_id))
    ]) FROM fact_transactions
    UNION ALL SELECT 'fact_performance', unnest([
        ('check', 'expense_ratio_pct', count(*) FILTER (expense_ratio_pct NOT BETWEEN 0.1 AND 2.5)),
        ('check', 'morningstar_rating', count(*) FILTER (morningstar_rating NOT BETWEEN 1 AND 5)),
        ('primary_key', '*', count(*) - count(DISTINCT amfi_code))
    ]) FROM performance_clean
    UNION ALL SELECT 'fact_aum', unnest([
        ('not_null', 'aum_lakh_crore', count(*) - count(aum_lakh_crore)),
        ('not_null', 'aum_crore', count(*) - count(aum_crore)),
        ('not_null', 'num_schemes', count(*) - count(num_schemes)),
        ('primary_key', '*', count(*) - count(DISTINCT (date_key, fund_house)))
    ]) FROM fact_aum
)
SELECT table_name, finding[1] AS rule, finding[2] AS column_name, finding[3] AS violations FROM counts
