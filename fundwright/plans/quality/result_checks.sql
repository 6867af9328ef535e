WITH figures(check_name, observed) AS (
    SELECT 'returns_finite', count(*)::DOUBLE FROM aligned_returns WHERE NOT isfinite(daily_return)
    UNION ALL SELECT 'returns_complete', count(*) FROM market_alignment WHERE NOT complete
    UNION ALL SELECT 'extreme_returns', quantile_cont(abs(daily_return), 0.999) FROM aligned_returns
    UNION ALL SELECT 'unique_schemes', count(*) - count(DISTINCT amfi_code) FROM fund_scorecard
    UNION ALL SELECT 'score_range', count(*) FROM fund_scorecard WHERE (fund_score BETWEEN 0 AND 100) IS NOT TRUE
    UNION ALL SELECT 'sharpe_ranks', count(*) FROM fund_scorecard place
              WHERE NOT EXISTS (SELECT 1 FROM fund_scorecard holder WHERE holder.sharpe_rank = place.score_rank)
)
SELECT *, coalesce(if(check_name = 'extreme_returns', observed < 0.25, observed = 0), false) AS passed FROM figures
