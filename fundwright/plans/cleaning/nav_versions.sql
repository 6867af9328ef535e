-- The last readable price per scheme and date, positive or not, and how many there were.
SELECT amfi_code, day AS nav_date, arg_max(number, ingest_seq) AS nav, max(ingest_seq) AS ingest_seq,
       count(*) AS versions
FROM nav_history
JOIN readable_dates d ON d.spelling = nav_date
JOIN readable_numbers n ON n.spelling = nav
WHERE amfi_code IS NOT NULL
GROUP BY amfi_code, day
