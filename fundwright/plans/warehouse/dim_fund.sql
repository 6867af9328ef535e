SELECT m.* EXCLUDE (ingest_seq) REPLACE (
    day AS launch_date,
    if(isfinite(expense_ratio_pct), expense_ratio_pct, NULL) AS expense_ratio_pct,
    if(isfinite(exit_load_pct), exit_load_pct, NULL) AS exit_load_pct
)
FROM fund_master m LEFT JOIN readable_dates ON spelling = launch_date
WHERE amfi_code IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY amfi_code ORDER BY ingest_seq) = 1
