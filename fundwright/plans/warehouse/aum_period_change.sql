SELECT fund_house, report_date, aum_crore, aum_crore - lag(aum_crore) OVER house AS change_crore,
       round(100 * (aum_crore / nullif(lag(aum_crore) OVER house, 0) - 1), 2) AS change_pct
FROM fact_aum
WINDOW house AS (PARTITION BY fund_house ORDER BY report_date)
