-- The market calendar, with the two indices' returns.
SELECT close_date AS day, max(index_return) FILTER (index_name = 'NIFTY50') AS nifty50_return,
       max(index_return) FILTER (index_name = 'NIFTY100') AS nifty100_return
FROM index_closes
WHERE is_market_date
GROUP BY close_date
