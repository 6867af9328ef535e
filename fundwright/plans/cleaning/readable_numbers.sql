-- Every spelling of a finite number in the raw tables, with its value.
SELECT spelling, try_cast(regexp_replace(spelling, '\s', '', 'g') AS DOUBLE) AS number
FROM (
    SELECT nav AS spelling FROM nav_history
    UNION SELECT amount_inr FROM investor_transactions
    UNION SELECT weight_pct FROM portfolio_holdings
    UNION SELECT spelling FROM vendor_metric_cells
)
WHERE regexp_full_match(spelling, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') AND isfinite(number)
