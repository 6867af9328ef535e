SELECT *, 100 * total_amount_inr::DOUBLE
          / nullif(sum(total_amount_inr) OVER (PARTITION BY filters_off, state, age_group, city_tier), 0)
          AS amount_share_pct
FROM (
    SELECT grouping(t.state, t.age_group, t.city_tier)::INT AS filters_off, coalesce(t.state, 'All') AS state,
           coalesce(t.age_group, 'All') AS age_group, coalesce(t.city_tier, 'All') AS city_tier, transaction_type,
           count(*) AS transaction_count, sum(amount_inr)::BIGINT AS total_amount_inr
    FROM transactions_clean t
    WHERE t.state IS NOT NULL AND t.age_group IS NOT NULL AND t.city_tier IS NOT NULL
    GROUP BY transaction_type, CUBE (t.state, t.age_group, t.city_tier)
)
