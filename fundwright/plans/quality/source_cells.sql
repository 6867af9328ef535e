-- Each row becomes a list of text cells, in which a missing value is null.
WITH lists(dataset, cells) AS (
    SELECT 'fund_master', to_json(t) FROM (SELECT * EXCLUDE (ingest_seq) FROM fund_master) t
    UNION ALL SELECT 'nav_history', to_json(t) FROM (SELECT * EXCLUDE (ingest_seq) FROM nav_history) t
    UNION ALL SELECT 'aum_by_fund_house', to_json(t) FROM (SELECT * EXCLUDE (ingest_seq) FROM aum_by_fund_house) t
    UNION ALL SELECT 'monthly_sip_inflows', to_json(t) FROM (SELECT * EXCLUDE (ingest_seq) FROM monthly_sip_inflows) t
    UNION ALL SELECT 'category_inflows', to_json(t) FROM category_inflows t
    UNION ALL SELECT 'industry_folio_count', to_json(t) FROM (SELECT * EXCLUDE (ingest_seq) FROM industry_folio_count) t
    UNION ALL SELECT 'scheme_performance', to_json(t) FROM (SELECT * EXCLUDE (ingest_seq) FROM scheme_performance) t
    UNION ALL SELECT 'investor_transactions', to_json(t)
              FROM (SELECT * EXCLUDE (ingest_seq) FROM investor_transactions) t
    UNION ALL SELECT 'portfolio_holdings', to_json(t) FROM portfolio_holdings t
    UNION ALL SELECT 'benchmark_indices', to_json(t) FROM (SELECT * EXCLUDE (ingest_seq) FROM benchmark_indices) t
)
SELECT dataset, [if(c::VARCHAR IN ('null', '""', 'NaN'), NULL, c::VARCHAR) FOR c IN json_extract(cells, '$.*')] AS cells
FROM lists
