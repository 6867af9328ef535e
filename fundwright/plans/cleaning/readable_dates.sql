-- Every readable spelling of a date in the raw tables, with the day that it means.
WITH spellings AS (
    SELECT launch_date AS spelling FROM fund_master
    UNION SELECT nav_date FROM nav_history
    UNION SELECT report_date FROM aum_by_fund_house
    UNION SELECT transaction_date FROM investor_transactions
    UNION SELECT portfolio_date FROM portfolio_holdings
    UNION SELECT close_date FROM benchmark_indices
), parsed AS (
    SELECT spelling,
           coalesce(
               try_strptime(regexp_extract(spelling, '^\s*(\d{4}-\d\d-\d\d)\s*$', 1), '%Y-%m-%d'),
               try_strptime(regexp_extract(spelling, '^\s*(\d\d-\d\d-\d{4})\s*$', 1), '%m-%d-%Y'),
               try_strptime(regexp_extract(spelling, '^\s*(\d\d-\d\d-\d{4})\s*$', 1), '%d-%m-%Y')
           )::DATE AS day
    FROM spellings
)
SELECT spelling, day FROM parsed WHERE day IS NOT NULL
