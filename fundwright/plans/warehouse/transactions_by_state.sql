SELECT state, count(*) AS transaction_count, sum(amount_inr)::BIGINT AS total_amount_inr,
       ((200 * sum(amount_inr) + count(*)) // (2 * count(*))) / 100 AS average_amount_inr
FROM transactions_clean
GROUP BY state
