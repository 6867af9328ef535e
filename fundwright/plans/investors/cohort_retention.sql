WITH paid AS (
    SELECT investor_id, amount_inr, date_trunc('month', transaction_date)::DATE AS month_date,
           min(month_date) OVER (PARTITION BY investor_id) AS cohort_month
    FROM transactions_clean
    WHERE transaction_type = 'SIP' AND investor_id IS NOT NULL
), grid AS (
    SELECT cohort_month, count(DISTINCT investor_id) AS cohort_size,
           unnest(range(datediff('month', cohort_month, (SELECT max(month_date) FROM paid)) + 1))::INT AS months_since
    FROM paid
    GROUP BY cohort_month
)
SELECT g.cohort_month, months_since, cohort_size, count(DISTINCT investor_id) AS active_investors,
       coalesce(sum(amount_inr), 0)::BIGINT AS sip_amount_inr, 100 * active_investors / cohort_size AS retention_pct
FROM grid g
LEFT JOIN paid p ON p.cohort_month = g.cohort_month AND datediff('month', p.cohort_month, month_date) = months_since
GROUP BY g.cohort_month, months_since, cohort_size
