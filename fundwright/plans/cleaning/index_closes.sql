WITH closes AS (
    SELECT index_name, day AS close_date,
           CASE WHEN isfinite(close_value) AND close_value > 0 THEN close_value END AS close_value
    FROM benchmark_indices JOIN readable_dates ON spelling = close_date
    WHERE index_name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY index_name, day ORDER BY ingest_seq DESC) = 1
), dates AS (
    SELECT close_date, lag(close_date) OVER (ORDER BY close_date) AS preceding_date,
           bool_or(index_name = 'NIFTY50' AND close_value IS NOT NULL) AS is_market_date
    FROM closes
    GROUP BY close_date
)
SELECT c.index_name, c.close_date, c.close_value, c.close_value / p.close_value - 1 AS index_return, is_market_date
FROM closes c
JOIN dates d ON d.close_date = c.close_date
LEFT JOIN closes p ON p.index_name = c.index_name AND p.close_date = d.preceding_date
