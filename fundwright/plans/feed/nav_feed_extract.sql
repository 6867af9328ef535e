SELECT requested_code AS scheme_code, record_no, requested_name AS requested_scheme_name, scheme_name, nav_date, nav
FROM feed_records
QUALIFY rank() OVER (PARTITION BY requested_code ORDER BY fetched_at DESC, fetch_id DESC) = 1
