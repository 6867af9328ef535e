WITH levels AS (
    SELECT amfi_code, quantile_cont(daily_return, [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]) AS q
    FROM aligned_returns
    GROUP BY amfi_code
)
SELECT amfi_code, count(*) AS observations, avg(daily_return) AS mean_return, stddev_samp(daily_return) AS std_return,
       min(daily_return) AS min_return, q[1] AS p01, q[2] AS p05, q[3] AS p25, q[4] AS p50, q[5] AS p75, q[6] AS p95,
       q[7] AS p99, max(daily_return) AS max_return,
       least(q[3], min(daily_return) FILTER (daily_return >= q[3] - 1.5 * (q[5] - q[3]))) AS whisker_low,
       greatest(q[5], max(daily_return) FILTER (daily_return <= q[5] + 1.5 * (q[5] - q[3]))) AS whisker_high
FROM aligned_returns JOIN levels USING (amfi_code)
WHERE daily_return IS NOT NULL
GROUP BY amfi_code, q
