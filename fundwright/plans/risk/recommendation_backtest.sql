WITH reviews AS (
    SELECT DISTINCT amfi_code, last_day(date_trunc('quarter', nav_date) + INTERVAL 2 MONTH) AS review_date,
           last_day(date_trunc('quarter', nav_date) + INTERVAL 5 MONTH) AS horizon
    FROM daily_returns
), judged AS (
    SELECT amfi_code, review_date, scheme_name,
           if(risk_grade IN ('Low', 'Moderate'), risk_grade, 'High') AS risk_appetite,
           CASE WHEN min(known) < max(known)
                THEN (avg(known) - 0.065 / 252) / stddev_samp(known) * sqrt(252) END AS sharpe_ratio_daily,
           arg_max(nav, nav_date) / arg_max(nav, nav_date) FILTER (known IS NOT NULL) - 1 AS forward_return
    FROM (
        SELECT *, CASE WHEN nav_date <= review_date THEN daily_return END AS known
        FROM reviews JOIN daily_returns USING (amfi_code) JOIN performance_clean USING (amfi_code)
        WHERE nav_date <= horizon AND horizon <= (SELECT max(nav_date) FROM nav_clean)
          AND risk_grade IN ('Low', 'Moderate', 'Moderately High', 'High', 'Very High')
    )
    GROUP BY amfi_code, review_date, scheme_name, risk_grade
)
SELECT review_date, risk_appetite,
       (row_number() OVER (field ORDER BY sharpe_ratio_daily DESC NULLS LAST, scheme_name NULLS LAST, amfi_code))::INT
           AS pick_rank,
       amfi_code, sharpe_ratio_daily, forward_return, count(*) OVER field AS candidates,
       avg(forward_return) OVER field AS mean_forward_return,
       rank() OVER (field ORDER BY forward_return) - 1 AS candidates_beaten
FROM judged
WINDOW field AS (PARTITION BY review_date, risk_appetite)
QUALIFY pick_rank <= 3
