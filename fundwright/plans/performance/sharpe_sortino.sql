SELECT amfi_code, count(daily_return) AS return_count, avg(daily_return) AS daily_return_mean,
       stddev_samp(daily_return) AS daily_return_std,
       CASE WHEN min(excess) < max(excess) THEN avg(excess) / stddev_samp(excess) * sqrt(252) END AS sharpe_ratio,
       CASE WHEN min(loss) < max(loss) THEN avg(excess) / stddev_samp(loss) * sqrt(252) END AS sortino_ratio
FROM (
    SELECT *, daily_return - (pow(1.065, 1 / 252) - 1) AS excess, if(excess < 0, excess, NULL) AS loss
    FROM aligned_returns
)
GROUP BY amfi_code
