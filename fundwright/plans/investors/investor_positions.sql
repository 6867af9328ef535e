SELECT investor_id, amfi_code,
       coalesce(sum(amount_inr) FILTER (transaction_type <> 'Redemption'), 0)::BIGINT AS invested_inr,
       coalesce(sum(amount_inr) FILTER (transaction_type = 'Redemption'), 0)::BIGINT AS redeemed_inr,
       coalesce(sum(amount_inr / price) FILTER (transaction_type <> 'Redemption'), 0) AS units_bought,
       coalesce(sum(amount_inr / price) FILTER (transaction_type = 'Redemption'), 0) AS units_sold,
       count(*) - count(price) AS unpriced_rows,
       round(greatest(units_bought - units_sold, 0) * last_nav, 2) AS market_value_inr
FROM priced_transactions
GROUP BY investor_id, amfi_code, last_nav
