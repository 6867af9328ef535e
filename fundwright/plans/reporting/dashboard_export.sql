SELECT 'industry_kpis' AS table_name, 'industry' AS page, count(*) AS row_count FROM industry_kpis
UNION ALL SELECT 'aum_trend', 'industry', count(*) FROM aum_trend
UNION ALL SELECT 'latest_aum_ranking', 'industry', count(*) FROM latest_aum_ranking
UNION ALL SELECT 'year_end_aum', 'industry', count(*) FROM year_end_aum
UNION ALL SELECT 'fund_screen', 'performance', count(*) FROM fund_screen
UNION ALL SELECT 'indexed_history', 'performance', count(*) FROM indexed_history
UNION ALL SELECT 'trailing_comparison', 'performance', count(*) FROM trailing_comparison
UNION ALL SELECT 'segment_kpis', 'investors', count(*) FROM segment_kpis
UNION ALL SELECT 'top_sip_states', 'investors', count(*) FROM top_sip_states
UNION ALL SELECT 'transactions_by_type', 'investors', count(*) FROM transactions_by_type
UNION ALL SELECT 'sip_by_age', 'investors', count(*) FROM sip_by_age
UNION ALL SELECT 'monthly_volume_dense', 'investors', count(*) FROM monthly_volume_dense
UNION ALL SELECT 'sip_vs_market', 'trends', count(*) FROM sip_vs_market
UNION ALL SELECT 'category_flow_matrix', 'trends', count(*) FROM category_flow_matrix
UNION ALL SELECT 'fiscal_top_categories', 'trends', count(*) FROM fiscal_top_categories
UNION ALL SELECT 'folio_growth', 'trends', count(*) FROM folio_growth
