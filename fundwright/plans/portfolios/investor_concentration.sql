WITH exposures AS (
    SELECT investor_id, amfi_code, sector, market_value_inr * weight / 100 AS exposure
    FROM investor_positions JOIN latest_holdings USING (amfi_code)
    WHERE market_value_inr > 0 AND weight > 0 AND sector IS NOT NULL
), investors AS (
    SELECT investor_id, count(DISTINCT amfi_code) AS scheme_count, sum(exposure) AS exposure_inr
    FROM exposures
    GROUP BY investor_id
)
SELECT investor_id, scheme_count, count(*) AS sector_count, exposure_inr,
       max(100 * exposure / exposure_inr) AS top_sector_pct, sum(pow(100 * exposure / exposure_inr, 2)) AS hhi
FROM (SELECT investor_id, sector, sum(exposure) AS exposure FROM exposures GROUP BY ALL)
JOIN investors USING (investor_id)
GROUP BY investor_id, scheme_count, exposure_inr
