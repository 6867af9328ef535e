WITH counts(dataset, rows_in, rows_added, rows_out) AS (
    SELECT 'fund_master', count(*), 0, (SELECT count(*) FROM dim_fund) FROM fund_master
    UNION ALL SELECT 'nav_history', count(*), (SELECT count(*) FROM nav_calendar_fill WHERE is_filled),
                     (SELECT count(*) FROM nav_calendar_fill) FROM nav_history
    UNION ALL SELECT 'aum_by_fund_house', count(*), 0, (SELECT count(*) FROM fact_aum) FROM aum_by_fund_house
    UNION ALL SELECT 'monthly_sip_inflows', count(*), 0, (SELECT count(*) FROM industry_months WHERE has_sip)
              FROM monthly_sip_inflows
    UNION ALL SELECT 'category_inflows', count(*), 0, count(month_date)
              FROM category_inflows LEFT JOIN readable_months ON spelling = report_month
    UNION ALL SELECT 'industry_folio_count', count(*), 0, (SELECT count(*) FROM industry_months WHERE has_folios)
              FROM industry_folio_count
    UNION ALL SELECT 'scheme_performance', count(*), 0, (SELECT count(*) FROM performance_clean) FROM scheme_performance
    UNION ALL SELECT 'investor_transactions', count(*), 0, (SELECT count(*) FROM transactions_clean)
              FROM investor_transactions
    UNION ALL SELECT 'portfolio_holdings', count(*), 0, count(day)
              FROM portfolio_holdings LEFT JOIN readable_dates ON spelling = portfolio_date
    UNION ALL SELECT 'benchmark_indices', count(*), 0, (SELECT count(*) FROM index_closes) FROM benchmark_indices
)
SELECT dataset, rows_in, rows_in + rows_added - rows_out AS rows_dropped, rows_added, rows_out FROM counts
