SELECT (SELECT count(*) FROM dim_fund) AS listed_funds,
       count(DISTINCT amfi_code) AS nav_funds,
       count(DISTINCT nav_date) AS observed_dates,
       (SELECT count(DISTINCT nav_date) FROM nav_calendar_fill) AS filled_dates,
       min(nav_date) AS nav_start,
       max(nav_date) AS nav_end,
       (SELECT count(*) FROM market_days) AS market_dates,
       (SELECT coalesce(string_agg(DISTINCT index_name, '|' ORDER BY index_name), '') FROM index_closes) AS index_names,
       (SELECT min(n) FROM (SELECT count(daily_return) AS n FROM aligned_returns GROUP BY amfi_code)) AS fewest_returns,
       (SELECT count(*) FROM transactions_clean) AS transaction_count,
       (SELECT min(transaction_date) FROM transactions_clean) AS transaction_start,
       (SELECT max(transaction_date) FROM transactions_clean) AS transaction_end
FROM nav_clean
