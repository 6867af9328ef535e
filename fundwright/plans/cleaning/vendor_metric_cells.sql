-- The non-null cells of the vendor's thirteen metrics, one per row.
SELECT ingest_seq, metric, spelling
FROM (
    UNPIVOT scheme_performance
    ON COLUMNS(* EXCLUDE (ingest_seq, amfi_code, scheme_name, fund_house, category, plan, risk_grade))
    INTO NAME metric VALUE spelling
)
