WITH lives AS (
    SELECT amfi_code, min(nav_date) AS first_nav_date, max(nav_date) AS last_nav_date
    FROM dim_fund LEFT JOIN nav_clean USING (amfi_code)
    GROUP BY amfi_code
), covered AS (
    SELECT amfi_code, count(*) AS days, count(*) FILTER (is_filled) AS carried
    FROM nav_calendar_fill JOIN market_days ON day = nav_date
    GROUP BY amfi_code
), counted AS (
    SELECT lives.*, coalesce(days, 0) AS covered_dates, coalesce(carried, 0) AS carried_dates,
           (SELECT count(*) FROM market_days) - coalesce(days, 0) AS missing_dates,
           (SELECT min(day) FROM market_days
            WHERE first_nav_date IS NULL OR day < first_nav_date OR day > last_nav_date) AS first_missing_date
    FROM lives LEFT JOIN covered USING (amfi_code)
)
SELECT *, covered_dates > 0 AND missing_dates = 0 AS complete FROM counted
