-- Each download once, with its parsed body and its status.
WITH parsed AS (
    SELECT DISTINCT * EXCLUDE (payload), if(json_valid(payload), payload, NULL) AS body FROM nav_feed
)
SELECT *, CASE
    WHEN json_type(body) IS DISTINCT FROM 'OBJECT' THEN 'not_object'
    WHEN json_type(body, '$.meta') IS DISTINCT FROM 'OBJECT' OR json_type(body, '$.data') IS DISTINCT FROM 'ARRAY'
        THEN 'bad_shape'
    WHEN json_array_length(body, '$.data') = 0 THEN 'no_records'
    WHEN list_count(json_extract_string(body, '$.data[*].date')) = 0
      OR list_count(json_extract_string(body, '$.data[*].nav')) = 0 THEN 'missing_fields'
    WHEN try_cast(regexp_extract(json_extract_string(body, '$.meta.scheme_code'), '^-?\d+$') AS BIGINT)
         IS DISTINCT FROM requested_code THEN 'code_mismatch'
    ELSE 'ok'
END AS status,
if(status = 'ok', coalesce(json_extract_string(body, '$.meta.scheme_name'), ''), NULL) AS scheme_name
FROM parsed
