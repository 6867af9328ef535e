-- Each transaction of a known investor and scheme, with the NAV then in force and the scheme's last.
SELECT t.investor_id, t.amfi_code, t.transaction_date, t.transaction_type, t.amount_inr, n.nav AS price,
       last_nav_date, last_nav, t.ingest_seq
FROM transactions_clean t
ASOF LEFT JOIN nav_clean n ON n.amfi_code = t.amfi_code AND t.transaction_date >= n.nav_date
LEFT JOIN (
    SELECT amfi_code, max(nav_date) AS last_nav_date, arg_max(nav, nav_date) AS last_nav
    FROM nav_clean GROUP BY amfi_code
) latest ON latest.amfi_code = t.amfi_code
WHERE t.investor_id IS NOT NULL AND t.amfi_code IS NOT NULL
