SELECT * EXCLUDE (scheme_name, fund_house, category, plan, risk_grade) FROM performance_clean
