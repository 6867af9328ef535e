SELECT count(r) AS observations, avg(r) AS mean_return, stddev_samp(r) AS std_return, min(r) AS min_return,
       quantile_cont(r, 0.001) AS p001, quantile_cont(r, 0.01) AS p01, quantile_cont(r, 0.05) AS p05,
       quantile_cont(r, 0.5) AS p50, quantile_cont(r, 0.95) AS p95, quantile_cont(r, 0.99) AS p99,
       quantile_cont(r, 0.999) AS p999, max(r) AS max_return
FROM (SELECT daily_return AS r FROM aligned_returns)
