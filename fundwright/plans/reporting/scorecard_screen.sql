SELECT amfi_code, scheme_name, fund_house, category, plan, score_rank, fund_score, cagr_3yr, sharpe_ratio,
       annualized_alpha, expense_ratio_pct
FROM fund_scorecard
