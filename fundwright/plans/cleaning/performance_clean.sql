WITH complete AS (
    SELECT ingest_seq, map(list(metric), list(number)) AS m
    FROM vendor_metric_cells JOIN readable_numbers USING (spelling)
    WHERE metric NOT IN ('aum_crore', 'morningstar_rating') OR abs(number) < pow(2, 63)
    GROUP BY ingest_seq
    HAVING count(*) = 13
)
SELECT amfi_code, scheme_name, fund_house, category, plan,
       m['return_1yr_pct'] AS return_1yr_pct, m['return_3yr_pct'] AS return_3yr_pct,
       m['return_5yr_pct'] AS return_5yr_pct, m['benchmark_3yr_pct'] AS benchmark_3yr_pct,
       m['alpha'] AS alpha, m['beta'] AS beta, m['sharpe_ratio'] AS sharpe_ratio, m['sortino_ratio'] AS sortino_ratio,
       m['std_dev_ann_pct'] AS std_dev_ann_pct, m['max_drawdown_pct'] AS max_drawdown_pct,
       trunc(m['aum_crore'])::BIGINT AS aum_crore, m['expense_ratio_pct'] AS expense_ratio_pct,
       trunc(m['morningstar_rating'])::BIGINT AS morningstar_rating, risk_grade,
       concat_ws('|',
           CASE WHEN m['sharpe_ratio'] > 3 THEN 'sharpe_ratio_above_3' END,
           CASE WHEN m['sortino_ratio'] > 3 THEN 'sortino_ratio_above_3' END,
           CASE WHEN m['expense_ratio_pct'] NOT BETWEEN 0.1 AND 2.5 THEN 'expense_ratio_out_of_range' END
       ) AS anomaly_flags
FROM scheme_performance JOIN complete USING (ingest_seq)
WHERE amfi_code IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY amfi_code ORDER BY ingest_seq) = 1
