SELECT date_trunc('month', close_date)::DATE AS month_date, close_date, close_value
FROM index_closes
WHERE index_name = 'NIFTY50' AND close_value IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY month_date ORDER BY close_date DESC) = 1
