WITH sip AS (
    SELECT month_date, s.* FROM monthly_sip_inflows s JOIN readable_months ON spelling = report_month
    QUALIFY row_number() OVER (PARTITION BY month_date ORDER BY ingest_seq DESC) = 1
), folios AS (
    SELECT month_date, f.* FROM industry_folio_count f JOIN readable_months ON spelling = report_month
    QUALIFY row_number() OVER (PARTITION BY month_date ORDER BY ingest_seq DESC) = 1
)
SELECT strftime(month_date, '%Y-%m') AS report_month, month_date,
       sip.ingest_seq IS NOT NULL AS has_sip, folios.ingest_seq IS NOT NULL AS has_folios, sip_inflow_crore,
       CASE WHEN isfinite(COLUMNS('accounts|aum|folios')) THEN COLUMNS('accounts|aum|folios') END
FROM sip FULL JOIN folios USING (month_date)
