WITH keys(dataset, key_column) AS (
    VALUES ('nav_history', 'amfi_code'), ('investor_transactions', 'amfi_code'),
           ('investor_transactions', 'investor_id'), ('portfolio_holdings', 'stock_symbol')
), sizes(dataset, key_column, is_null, size) AS (
    SELECT 'nav_history', 'amfi_code', amfi_code IS NULL, count(*) FROM nav_history GROUP BY amfi_code
    UNION ALL SELECT 'investor_transactions', 'amfi_code', amfi_code IS NULL, count(*)
              FROM investor_transactions GROUP BY amfi_code
    UNION ALL SELECT 'investor_transactions', 'investor_id', investor_id IS NULL, count(*)
              FROM investor_transactions GROUP BY investor_id
    UNION ALL SELECT 'portfolio_holdings', 'stock_symbol', stock_symbol IS NULL, count(*)
              FROM portfolio_holdings GROUP BY stock_symbol
)
SELECT dataset, key_column, coalesce(sum(size), 0)::BIGINT AS row_count,
       coalesce(sum(size) FILTER (is_null), 0)::BIGINT AS null_keys, count(*) FILTER (NOT is_null) AS distinct_keys,
       coalesce(max(size) FILTER (NOT is_null), 0) AS largest_group
FROM keys LEFT JOIN sizes USING (dataset, key_column)
GROUP BY dataset, key_column
