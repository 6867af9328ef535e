WITH used(table_name, column_name, key) AS (
    SELECT 'fact_nav', 'amfi_code', amfi_code FROM nav_calendar_fill
    UNION ALL SELECT 'fact_nav', 'date_key', date_key FROM nav_calendar_fill
    UNION ALL SELECT 'fact_transactions', 'amfi_code', amfi_code FROM fact_transactions
    UNION ALL SELECT 'fact_transactions', 'date_key', date_key FROM fact_transactions
    UNION ALL SELECT 'fact_performance', 'amfi_code', amfi_code FROM performance_clean
    UNION ALL SELECT 'fact_aum', 'date_key', date_key FROM fact_aum
    UNION ALL VALUES ('fact_nav', 'amfi_code', NULL), ('fact_nav', 'date_key', NULL),
                     ('fact_transactions', 'amfi_code', NULL), ('fact_transactions', 'date_key', NULL),
                     ('fact_performance', 'amfi_code', NULL), ('fact_aum', 'date_key', NULL)
), checked AS (
    SELECT *, CASE WHEN column_name = 'amfi_code' AND key NOT IN (SELECT amfi_code FROM dim_fund)
                     OR column_name = 'date_key' AND key NOT IN (SELECT date_key FROM dim_date) THEN key END AS orphan
    FROM used
)
SELECT table_name, column_name, count(key) AS checked_rows, count(orphan) AS orphan_rows,
       count(DISTINCT orphan) AS orphan_keys, min(orphan) AS smallest_orphan_key
FROM checked
GROUP BY ALL
