SELECT module, day,
       count(*) FILTER (try_no = 1) AS requests,
       count(*) FILTER (try_no > 1) AS retries,
       count(*) FILTER (http_status = 429) AS rate_limited,
       count(*) FILTER (http_status NOT IN (200, 204, 304, 429)) AS other_errors,
       count(*) FILTER (http_status = 200 AND NOT is_answer) AS malformed,
       count(*) FILTER (try_no = 1 AND NOT was_answered) AS never_answered
FROM (
    SELECT *, row_number() OVER tries AS try_no, first_value(instant::DATE) OVER tries AS day,
           bool_or(is_answer) OVER (PARTITION BY module, pull_id, page_token) AS was_answered
    FROM (
        SELECT *, http_status IN (204, 304)
                      OR (http_status = 200 AND try(json_type(body)) = 'OBJECT') IS TRUE AS is_answer
        FROM api_pages LEFT JOIN text_readings ON content = received_at
    )
    WINDOW tries AS (PARTITION BY module, pull_id, page_token ORDER BY response_id)
)
GROUP BY module, day
