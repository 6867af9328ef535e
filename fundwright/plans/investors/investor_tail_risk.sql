WITH holdings AS (
    SELECT investor_id, amfi_code, market_value_inr AS value, coalesce(complete, false) AS covered
    FROM investor_positions LEFT JOIN market_alignment USING (amfi_code)
    WHERE market_value_inr > 0
), alone AS (
    SELECT amfi_code, quantile_cont(daily_return, 0.05) AS own_var FROM aligned_returns GROUP BY amfi_code
), totals AS (
    SELECT investor_id, count(*) FILTER (covered) AS covered_schemes, sum(if(covered, value, 0)) AS covered_inr,
           sum(if(covered, 0, value)) AS uncovered_inr, sum(value * own_var) FILTER (covered) AS undiversified_var_inr
    FROM holdings LEFT JOIN alone USING (amfi_code)
    GROUP BY investor_id
), outcomes AS (
    SELECT investor_id, sum(value * daily_return) AS outcome
    FROM holdings JOIN aligned_returns USING (amfi_code)
    WHERE covered AND daily_return IS NOT NULL
    GROUP BY investor_id, nav_date
), cutoffs AS (
    SELECT investor_id, quantile_cont(outcome, 0.05) AS var_95_inr,
           list_sort(list(outcome))[(count(*) - 1) // 20 + 1] AS last_in_tail
    FROM outcomes
    GROUP BY investor_id
), tails AS (
    SELECT investor_id, var_95_inr, avg(outcome) AS cvar_95_inr
    FROM outcomes JOIN cutoffs USING (investor_id)
    WHERE outcome <= last_in_tail
    GROUP BY investor_id, var_95_inr
)
SELECT investor_id, covered_schemes, covered_inr, uncovered_inr, var_95_inr, cvar_95_inr, undiversified_var_inr
FROM totals LEFT JOIN tails USING (investor_id)
