WITH cells(dataset, column_name, bad_value, reason) AS (
    SELECT 'fund_master', 'launch_date', launch_date, 'bad_date' FROM fund_master
    UNION ALL SELECT 'nav_history', 'nav_date', nav_date, 'bad_date' FROM nav_history
    UNION ALL SELECT 'nav_history', 'nav', nav, 'bad_number' FROM nav_history
    UNION ALL SELECT 'aum_by_fund_house', 'report_date', report_date, 'bad_date' FROM aum_by_fund_house
    UNION ALL SELECT 'monthly_sip_inflows', 'report_month', report_month, 'bad_month' FROM monthly_sip_inflows
    UNION ALL SELECT 'category_inflows', 'report_month', report_month, 'bad_month' FROM category_inflows
    UNION ALL SELECT 'industry_folio_count', 'report_month', report_month, 'bad_month' FROM industry_folio_count
    UNION ALL SELECT 'scheme_performance', metric, spelling, 'bad_number' FROM vendor_metric_cells
    UNION ALL SELECT 'investor_transactions', 'transaction_date', transaction_date, 'bad_date'
              FROM investor_transactions
    UNION ALL SELECT 'investor_transactions', 'amount_inr', amount_inr, 'bad_number' FROM investor_transactions
    UNION ALL SELECT 'investor_transactions', 'transaction_type', transaction_type, 'unknown_category'
              FROM investor_transactions
    UNION ALL SELECT 'investor_transactions', 'kyc_status', kyc_status, 'unknown_category' FROM investor_transactions
    UNION ALL SELECT 'portfolio_holdings', 'portfolio_date', portfolio_date, 'bad_date' FROM portfolio_holdings
    UNION ALL SELECT 'portfolio_holdings', 'weight_pct', weight_pct, 'bad_number' FROM portfolio_holdings
    UNION ALL SELECT 'benchmark_indices', 'close_date', close_date, 'bad_date' FROM benchmark_indices
)
SELECT dataset, column_name, bad_value, reason, count(*) AS row_count
FROM cells
WHERE bad_value IS NOT NULL AND CASE reason
    WHEN 'bad_date' THEN bad_value NOT IN (SELECT spelling FROM readable_dates)
    WHEN 'bad_month' THEN bad_value NOT IN (SELECT spelling FROM readable_months)
    WHEN 'bad_number' THEN bad_value NOT IN (SELECT spelling FROM readable_numbers)
    ELSE NOT EXISTS (SELECT 1 FROM known_categories k WHERE k.column_name = cells.column_name AND spelling = bad_value)
END
GROUP BY ALL
