WITH winners AS (
    SELECT * FROM feed_prices
    QUALIFY row_number() OVER (
        PARTITION BY amfi_code, nav_date ORDER BY fetched_at DESC, fetch_id DESC, record_no DESC
    ) = 1
)
SELECT amfi_code, nav_date, coalesce(w.nav, h.nav) AS nav,
       CASE WHEN h.nav IS NULL THEN 'inserted' WHEN w.nav IS NULL THEN 'kept'
            WHEN w.nav <> h.nav THEN 'updated' ELSE 'confirmed' END AS merge_action,
       fetch_id
FROM nav_clean h FULL JOIN winners w USING (amfi_code, nav_date)
