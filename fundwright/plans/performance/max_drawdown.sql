WITH highs AS (
    SELECT amfi_code, nav_date, nav, max(nav) OVER (PARTITION BY amfi_code ORDER BY nav_date) AS high
    FROM aligned_returns
), troughs AS (
    SELECT amfi_code, nav / high - 1 AS depth, nav_date AS trough, high AS peak_nav
    FROM highs
    QUALIFY row_number() OVER (PARTITION BY amfi_code ORDER BY depth, nav_date) = 1
)
SELECT amfi_code, depth AS max_drawdown,
       max(nav_date) FILTER (nav_date <= trough AND nav = peak_nav) AS drawdown_peak_date,
       trough AS drawdown_trough_date,
       min(nav_date) FILTER (nav_date >= trough AND nav >= peak_nav) AS drawdown_recovery_date,
       drawdown_recovery_date IS NOT NULL AS drawdown_recovered
FROM highs JOIN troughs USING (amfi_code)
GROUP BY amfi_code, depth, trough
