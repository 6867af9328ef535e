WITH RECURSIVE links AS (
    SELECT unnest([code_a, code_b]) AS one, unnest([code_b, code_a]) AS other
    FROM portfolio_overlap
    WHERE round(overlap_pct, 6) >= 50
), reach(amfi_code, member) AS (
    SELECT amfi_code, amfi_code FROM dim_fund
    UNION
    SELECT amfi_code, other FROM reach JOIN links ON one = member
)
SELECT amfi_code, fund_house, min(member) AS group_id, count(*) AS group_size,
       (SELECT count(*) FROM links WHERE one = amfi_code) AS link_count
FROM dim_fund JOIN reach USING (amfi_code)
GROUP BY amfi_code, fund_house
