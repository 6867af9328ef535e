WITH gaps AS (
    SELECT investor_id, transaction_date, amount_inr,
           transaction_date - lag(transaction_date) OVER (PARTITION BY investor_id ORDER BY transaction_date) AS gap
    FROM transactions_clean
    WHERE transaction_type = 'SIP' AND investor_id IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (gap > 35) OVER (PARTITION BY investor_id ORDER BY transaction_date) AS streak_no
    FROM gaps
)
SELECT investor_id, min(transaction_date) AS streak_start, max(transaction_date) AS streak_end,
       count(*) AS instalments, sum(amount_inr)::BIGINT AS total_amount_inr
FROM numbered
GROUP BY investor_id, streak_no
