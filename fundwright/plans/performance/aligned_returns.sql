SELECT amfi_code, nav_date, nav, nav / lag(nav) OVER (PARTITION BY amfi_code ORDER BY nav_date) - 1 AS daily_return,
       nifty50_return, nifty100_return
FROM nav_calendar_fill JOIN market_days ON day = nav_date
WHERE amfi_code IN (SELECT amfi_code FROM dim_fund)
