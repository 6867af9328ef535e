WITH days AS (
    SELECT amfi_code, unnest(generate_series(min(nav_date), max(nav_date), INTERVAL 1 DAY))::DATE AS day
    FROM nav_clean
    GROUP BY amfi_code
)
SELECT d.amfi_code, day AS nav_date, strftime(day, '%Y%m%d')::INT AS date_key, nav, n.nav_date < day AS is_filled
FROM days d ASOF JOIN nav_clean n ON d.amfi_code = n.amfi_code AND d.day >= n.nav_date
