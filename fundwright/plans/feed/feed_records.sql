-- The elements of every good response's list, as text.
SELECT * EXCLUDE (element), json_extract_string(element, '$.date') AS nav_date,
       json_extract_string(element, '$.nav') AS nav
FROM (
    SELECT requested_code, requested_name, scheme_name, fetched_at, fetch_id,
           unnest(range(1, json_array_length(body, '$.data')::BIGINT + 1))::INT AS record_no,
           unnest(json_extract(body, '$.data[*]')) AS element
    FROM feed_responses
    WHERE status = 'ok'
)
