SELECT report_month, sip_inflow_crore, lag(sip_inflow_crore, 12) OVER (ORDER BY month_date) AS prior_year_inflow,
       round(100 * (sip_inflow_crore / nullif(prior_year_inflow, 0) - 1), 2) AS calculated_yoy_growth_pct
FROM industry_months
WHERE has_sip
