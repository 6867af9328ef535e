WITH names AS (
    SELECT ['observations', 'mean_return', 'std_return', 'min_return', 'p01', 'p05', 'p50', 'p95', 'p99', 'max_return']
), cells(statistic, value) AS (
    SELECT unnest((FROM names)),
           unnest([observations, mean_return, std_return, min_return, p01, p05, p50, p95, p99, max_return])
    FROM return_summary_by_fund
    UNION ALL SELECT unnest((FROM names)), NULL
)
SELECT statistic, count(value) AS funds, round(avg(value), 5) AS mean_value, round(stddev_samp(value), 5) AS std_value,
       round(min(value), 5) AS min_value, round(quantile_cont(value, 0.25), 5) AS q25,
       round(quantile_cont(value, 0.5), 5) AS q50, round(quantile_cont(value, 0.75), 5) AS q75,
       round(max(value), 5) AS max_value
FROM cells
GROUP BY statistic
