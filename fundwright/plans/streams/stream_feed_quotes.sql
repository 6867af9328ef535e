WITH counts AS (
    SELECT requested_code AS amfi_code, count(*) AS responses, count(*) FILTER (status <> 'ok') AS rejected_responses
    FROM feed_responses
    GROUP BY requested_code
), quotes AS (
    SELECT amfi_code, nav_date, nav, fetch_id FROM feed_prices
    QUALIFY row_number() OVER (
        PARTITION BY amfi_code ORDER BY nav_date DESC, fetched_at DESC, fetch_id DESC, record_no DESC
    ) = 1
)
SELECT * FROM counts LEFT JOIN quotes USING (amfi_code)
