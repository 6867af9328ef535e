SELECT length(amfi_code::VARCHAR)::INT AS code_length, count(DISTINCT amfi_code) AS codes,
       min(amfi_code) FILTER (amfi_code >= 0) AS lowest_code, max(amfi_code) FILTER (amfi_code >= 0) AS highest_code
FROM fund_master
WHERE amfi_code IS NOT NULL
GROUP BY ROLLUP (code_length)
HAVING codes > 0
