SELECT * EXCLUDE (value),
       100 * value / first_value(value) OVER (PARTITION BY series_id ORDER BY value_date) AS indexed_value
FROM common_window
