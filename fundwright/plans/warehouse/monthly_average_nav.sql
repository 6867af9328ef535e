SELECT strftime(nav_date, '%Y-%m') AS nav_month, round(avg(nav), 4) AS average_nav, count(*) AS scheme_day_observations
FROM nav_calendar_fill
GROUP BY ALL
