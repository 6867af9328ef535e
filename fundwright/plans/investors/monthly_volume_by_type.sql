SELECT date_trunc('month', transaction_date)::DATE AS month_date, transaction_type, count(*) AS transaction_count,
       sum(amount_inr)::BIGINT AS total_amount_inr
FROM transactions_clean
GROUP BY ALL
