WITH horizons AS (
    SELECT amfi_code, nav_date, nav, (SELECT max(day) FROM market_days) AS as_of_date, unnest([1, 3, 5]) AS horizon
    FROM aligned_returns
), rates AS (
    SELECT amfi_code, as_of_date, horizon,
           max(nav_date) FILTER (nav_date <= as_of_date - to_years(horizon)) AS start_date,
           arg_max(nav, nav_date) / arg_max(nav, nav_date) FILTER (nav_date <= as_of_date - to_years(horizon))
               AS growth,
           pow(growth, 365.2425 / nullif(max(nav_date) - start_date, 0)) - 1 AS rate
    FROM horizons
    GROUP BY amfi_code, as_of_date, horizon
)
SELECT amfi_code, as_of_date,
       max(rate) FILTER (horizon = 1) AS cagr_1yr, max(start_date) FILTER (horizon = 1) AS cagr_1yr_start_date,
       max(rate) FILTER (horizon = 3) AS cagr_3yr, max(start_date) FILTER (horizon = 3) AS cagr_3yr_start_date,
       max(rate) FILTER (horizon = 5) AS cagr_5yr, max(start_date) FILTER (horizon = 5) AS cagr_5yr_start_date
FROM rates
GROUP BY amfi_code, as_of_date
