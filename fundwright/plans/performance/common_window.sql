WITH series AS (
    SELECT 'fund' AS series_type, amfi_code::VARCHAR AS series_id, scheme_name AS series_name, nav_date AS value_date,
           nav AS value
    FROM aligned_returns JOIN fund_scorecard USING (amfi_code)
    WHERE score_rank <= 5
    UNION ALL
    SELECT 'index', index_name, index_name, close_date, close_value
    FROM index_closes
    WHERE index_name IN ('NIFTY50', 'NIFTY100') AND close_value IS NOT NULL
), shared AS (
    SELECT * FROM series
    QUALIFY count(*) OVER (PARTITION BY value_date) = 2 + (SELECT count(*) FROM fund_scorecard WHERE score_rank <= 5)
)
SELECT * FROM shared WHERE value_date >= (SELECT max(value_date) - INTERVAL 3 YEAR FROM shared)
