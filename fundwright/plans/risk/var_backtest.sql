WITH windows AS (
    SELECT *, list_sort(list(daily_return) OVER (
        PARTITION BY amfi_code ORDER BY nav_date ROWS BETWEEN 252 PRECEDING AND 1 PRECEDING
    )) AS sorted
    FROM daily_returns
), tested AS (
    SELECT amfi_code, nav_date, daily_return, sorted[13] + (sorted[14] - sorted[13]) * 0.55 AS forecast
    FROM windows
    WHERE len(sorted) = 252
)
SELECT amfi_code, count(*) AS tested_days, count(*) FILTER (daily_return < forecast) AS breaches,
       100 * breaches / tested_days AS breach_rate_pct,
       max(nav_date) FILTER (daily_return < forecast) AS last_breach_date, 100 * avg(forecast) AS mean_var_pct
FROM tested
GROUP BY amfi_code
