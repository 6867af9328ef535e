WITH stocks AS (
    SELECT amfi_code, fund_house, stock_symbol, sum(weight) AS weight
    FROM latest_holdings JOIN dim_fund USING (amfi_code)
    WHERE weight > 0
    GROUP BY ALL
)
SELECT a.amfi_code AS code_a, b.amfi_code AS code_b, fund_house, count(*) AS shared_stocks,
       sum(least(a.weight, b.weight)) AS overlap_pct
FROM stocks a JOIN stocks b USING (fund_house, stock_symbol)
WHERE a.amfi_code < b.amfi_code
GROUP BY ALL
