-- Each scheme's holdings on its own latest date; a weight that is no number is null.
SELECT amfi_code, stock_symbol, sector, number AS weight
FROM portfolio_holdings
JOIN readable_dates d ON d.spelling = portfolio_date
LEFT JOIN readable_numbers n ON n.spelling = weight_pct
QUALIFY day = max(day) OVER (PARTITION BY amfi_code)
