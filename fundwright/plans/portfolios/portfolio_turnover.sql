WITH weights AS (
    SELECT amfi_code, day, stock_symbol, sum(number) AS weight
    FROM portfolio_holdings
    JOIN readable_dates d ON d.spelling = portfolio_date
    JOIN readable_numbers n ON n.spelling = weight_pct
    WHERE amfi_code IS NOT NULL AND stock_symbol IS NOT NULL AND number > 0
    GROUP BY ALL
), steps AS (
    SELECT amfi_code, day AS portfolio_date, lag(day) OVER (PARTITION BY amfi_code ORDER BY day) AS previous_date
    FROM (SELECT DISTINCT amfi_code, day FROM weights)
), stocks AS (
    SELECT amfi_code, portfolio_date, previous_date, stock_symbol,
           sum(if(day = portfolio_date, weight, 0)) AS held, sum(if(day = previous_date, weight, 0)) AS was_held
    FROM steps JOIN weights USING (amfi_code)
    WHERE day BETWEEN previous_date AND portfolio_date
    GROUP BY ALL
)
SELECT amfi_code, portfolio_date, previous_date, count(*) FILTER (was_held = 0) AS stocks_added,
       count(*) FILTER (held = 0) AS stocks_dropped, count(*) FILTER (held > 0 AND was_held > 0) AS stocks_kept,
       sum(if(was_held = 0, held, 0)) AS added_weight_pct, sum(if(held = 0, was_held, 0)) AS dropped_weight_pct,
       round(sum(abs(held - was_held)) / 2, 6) AS turnover_pct
FROM stocks GROUP BY ALL
