SELECT min(month_date) AS peak_month, max(sip_inflow_crore) AS peak_inflow_crore
FROM industry_months
WHERE sip_inflow_crore = (SELECT max(sip_inflow_crore) FROM industry_months)
