WITH closes AS (
    SELECT amfi_code, date_trunc('month', nav_date)::DATE AS month_date, max(nav_date) AS nav_date,
           arg_max(nav, nav_date) AS nav, count(*) FILTER (NOT is_filled) AS observed_days
    FROM nav_calendar_fill JOIN dim_fund USING (amfi_code)
    WHERE fund_house || scheme_name || category || sub_category || plan IS NOT NULL
    GROUP BY ALL
)
SELECT *, nav / lag(nav) OVER (PARTITION BY amfi_code ORDER BY month_date) - 1 AS monthly_return FROM closes
