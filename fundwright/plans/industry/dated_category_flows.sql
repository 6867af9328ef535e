-- Category inflows that have a category and a readable month; a value that is not finite is null.
SELECT category, month_date, if(isfinite(net_inflow_crore), net_inflow_crore, NULL) AS inflow
FROM category_inflows JOIN readable_months ON spelling = report_month
WHERE category IS NOT NULL
