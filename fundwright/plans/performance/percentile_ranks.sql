WITH cells AS (
    SELECT amfi_code, unnest(['growth', 'sharpe', 'alpha', 'expense', 'drawdown', 'sortino']) AS metric,
           unnest([cagr_3yr, sharpe_ratio, annualized_alpha, -expense_ratio_pct, d.max_drawdown, sortino_ratio])
               AS value
    FROM market_alignment
    JOIN dim_fund USING (amfi_code)
    JOIN trailing_cagr USING (amfi_code)
    JOIN sharpe_sortino USING (amfi_code)
    JOIN alpha_beta USING (amfi_code)
    JOIN max_drawdown d USING (amfi_code)
    WHERE complete
), ranked AS (
    SELECT amfi_code, metric, value,
           (rank() OVER (PARTITION BY metric ORDER BY value NULLS LAST)
            + (count(*) OVER (PARTITION BY metric, value) - 1) / 2)
           / count(value) OVER (PARTITION BY metric) * 100 AS score,
           rank() OVER (PARTITION BY metric ORDER BY value DESC NULLS LAST) AS place
    FROM cells
), known AS (
    SELECT amfi_code, if(value IS NULL, NULL, metric) AS metric, score, place FROM ranked
)
SELECT amfi_code, max(score) FILTER (metric = 'growth') AS score_3yr_return_rank,
       max(score) FILTER (metric = 'sharpe') AS score_sharpe_rank,
       max(score) FILTER (metric = 'alpha') AS score_alpha_rank,
       max(score) FILTER (metric = 'expense') AS score_expense_rank,
       max(score) FILTER (metric = 'drawdown') AS score_drawdown_rank,
       max(place) FILTER (metric = 'sharpe') AS sharpe_rank, max(place) FILTER (metric = 'sortino') AS sortino_rank
FROM known
GROUP BY amfi_code
