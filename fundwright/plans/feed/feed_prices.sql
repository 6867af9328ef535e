-- The records that hold a day-first date and a positive number.
SELECT * FROM (
    SELECT requested_code AS amfi_code, fetched_at, fetch_id, record_no,
           try_strptime(regexp_extract(nav_date, '^\s*(\d\d-\d\d-\d{4})\s*$', 1), '%d-%m-%Y')::DATE AS nav_date,
           try_cast(regexp_extract(nav, '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*$', 1) AS DOUBLE) AS nav
    FROM feed_records
)
WHERE nav_date IS NOT NULL AND nav > 0 AND isfinite(nav)
