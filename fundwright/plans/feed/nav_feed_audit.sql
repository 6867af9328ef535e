SELECT fetch_id, requested_code, status,
       if(status = 'ok', json_array_length(body, '$.data'), NULL)::INT AS record_count,
       scheme_name,
       NOT list_has_all(
           regexp_extract_all(lower(scheme_name), '[a-z0-9]+'), regexp_extract_all(lower(requested_name), '[a-z0-9]+')
       ) AS name_warning
FROM feed_responses
