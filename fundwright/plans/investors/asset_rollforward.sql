-- Every investor's holding is valued on every day.
WITH trades AS (
    SELECT investor_id, amfi_code, transaction_date AS day, max(last_nav_date) AS last_nav_date,
           sum(if(transaction_type = 'Redemption', 0, amount_inr)) AS paid_in,
           sum(if(transaction_type = 'Redemption', amount_inr, 0)) AS paid_out,
           sum(if(transaction_type = 'Redemption', -amount_inr, amount_inr) / price) AS units
    FROM priced_transactions
    WHERE price IS NOT NULL
    GROUP BY ALL
), spells AS (
    SELECT amfi_code, day AS since, paid_in, paid_out, greatest(sum(units) OVER in_order, 0) AS held,
           coalesce(lead(day) OVER in_order - 1, greatest(max(day) OVER (PARTITION BY amfi_code), last_nav_date))
           AS until
    FROM trades
    WINDOW in_order AS (PARTITION BY investor_id, amfi_code ORDER BY day)
), calendar AS (
    SELECT d.amfi_code, day, nav
    FROM (
        SELECT amfi_code, unnest(generate_series(min(since), max(until), INTERVAL 1 DAY))::DATE AS day
        FROM spells GROUP BY amfi_code
    ) d ASOF JOIN nav_clean n ON n.amfi_code = d.amfi_code AND d.day >= n.nav_date
), days AS (
    SELECT amfi_code, day, nav, sum(held) AS held, count(*) FILTER (held * nav > 0.5) AS accounts,
           sum(if(day = since, paid_in, 0)) AS paid_in, sum(if(day = since, paid_out, 0)) AS paid_out
    FROM (SELECT *, since + unnest(range(until - since + 1))::INT AS day FROM spells)
    JOIN calendar USING (amfi_code, day)
    GROUP BY amfi_code, day, nav
), gains AS (
    SELECT *, coalesce((nav - lag(nav) OVER in_order) * lag(held) OVER in_order, 0) AS gain
    FROM days
    WINDOW in_order AS (PARTITION BY amfi_code ORDER BY day)
), months AS (
    SELECT amfi_code, date_trunc('month', day)::DATE AS month_date, sum(paid_in)::BIGINT AS purchases_inr,
           sum(paid_out)::BIGINT AS redemptions_inr, sum(gain) AS gain, sum(held * nav) AS asset_days,
           arg_max(held * nav, day) AS closing, arg_max(accounts, day) AS open_accounts
    FROM gains
    GROUP BY ALL
), opened AS (
    SELECT *, coalesce(lag(closing) OVER (PARTITION BY amfi_code ORDER BY month_date), 0) AS opening FROM months
)
SELECT amfi_code, month_date, round(opening, 2) AS opening_inr, purchases_inr, redemptions_inr,
       round(gain, 2) AS market_gain_inr,
       round(closing + redemptions_inr - opening - purchases_inr - gain, 2) AS adjustment_inr,
       round(closing, 2) AS closing_inr, round(asset_days * expense_ratio_pct / 36500, 2) AS fees_inr, open_accounts
FROM opened LEFT JOIN dim_fund USING (amfi_code)
