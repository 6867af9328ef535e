-- Every readable spelling of a month in the raw tables, with the month's first day.
SELECT spelling,
       make_date(regexp_extract(spelling, '(\d+)-', 1)::INT, regexp_extract(spelling, '-(\d+)', 1)::INT, 1)
           AS month_date
FROM (
    SELECT report_month AS spelling FROM monthly_sip_inflows
    UNION SELECT report_month FROM category_inflows
    UNION SELECT report_month FROM industry_folio_count
)
WHERE regexp_full_match(spelling, '\s*\d{4}-(0?[1-9]|1[0-2])\s*')
