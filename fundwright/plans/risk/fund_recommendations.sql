SELECT if(risk_grade IN ('Low', 'Moderate'), risk_grade, 'High') AS risk_appetite,
       (row_number() OVER (
           PARTITION BY risk_appetite ORDER BY sharpe_ratio_daily DESC NULLS LAST, scheme_name NULLS LAST, amfi_code
       ))::INT AS pick_rank,
       amfi_code, scheme_name, risk_grade, sharpe_ratio_daily, return_observations
FROM sharpe_by_scheme
WHERE risk_grade IN ('Low', 'Moderate', 'Moderately High', 'High', 'Very High')
QUALIFY pick_rank <= 3
