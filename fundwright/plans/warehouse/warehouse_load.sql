WITH stored_funds AS (
    SELECT amfi_code FROM dim_fund
    WHERE fund_house IS NOT NULL AND scheme_name IS NOT NULL AND category IS NOT NULL
      AND sub_category IS NOT NULL AND plan IS NOT NULL
), counts(table_name, built_rows, stored_rows) AS (
    SELECT 'src_' || dataset, rows_out, rows_out FROM clean_sources
    UNION ALL SELECT 'dim_fund', count(*), (SELECT count(*) FROM stored_funds) FROM dim_fund
    UNION ALL SELECT 'dim_date', count(*), count(*) FROM dim_date
    UNION ALL SELECT 'fact_nav', count(*), count(*) FILTER (nav > 0 AND amfi_code IN (FROM stored_funds))
              FROM nav_calendar_fill
    UNION ALL SELECT 'fact_transactions', count(*), count(*) FILTER (
                  investor_id IS NOT NULL AND state IS NOT NULL AND city IS NOT NULL AND amount_inr > 0
                  AND amfi_code IN (FROM stored_funds)
              ) FROM fact_transactions
    UNION ALL SELECT 'fact_performance', count(*), count(*) FILTER (
                  expense_ratio_pct BETWEEN 0.1 AND 2.5 AND morningstar_rating BETWEEN 1 AND 5
                  AND amfi_code IN (FROM stored_funds)
              ) FROM performance_clean
    UNION ALL SELECT 'fact_aum', count(*), count(aum_lakh_crore + aum_crore + num_schemes) FROM fact_aum
)
SELECT table_name, built_rows, built_rows - stored_rows AS quarantined_rows, stored_rows FROM counts
