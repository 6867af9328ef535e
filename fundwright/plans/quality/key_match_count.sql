SELECT count(DISTINCT amfi_code) AS master_codes,
       (SELECT count(DISTINCT amfi_code) FROM nav_history) AS nav_codes,
       (SELECT count(*) FROM scheme_code_coverage WHERE status = 'master_only') AS master_only_codes,
       (SELECT count(*) FROM scheme_code_coverage WHERE status = 'nav_only') AS nav_only_codes,
       count(amfi_code) AS master_rows,
       count(*) FILTER (amfi_code IN (SELECT amfi_code FROM nav_history)) AS matched_master_rows
FROM fund_master
