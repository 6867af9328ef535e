SELECT t.amfi_code, transaction_date, count(*) AS transaction_count,
       sum(if(transaction_type <> 'Redemption', amount_inr, 0))::BIGINT AS purchases_inr,
       sum(if(transaction_type = 'Redemption', amount_inr, 0))::BIGINT AS redemptions_inr,
       purchases_inr - redemptions_inr AS net_inflow_inr, nav, net_inflow_inr / nav AS net_units
FROM transactions_clean t LEFT JOIN nav_calendar_fill n ON n.amfi_code = t.amfi_code AND nav_date = transaction_date
WHERE t.amfi_code IS NOT NULL
GROUP BY t.amfi_code, transaction_date, nav
