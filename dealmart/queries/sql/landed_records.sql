-- The spelling of `payload` is DuckDB's own; only its content is to be compared.
SELECT response_id, pos::INT AS pos, module, element ->> 'id' AS id, element::TEXT AS payload,
       coalesce(nullif(element ->> 'Modified_Time', ''), element ->> 'Change_Log_Time__s')
           AS modified_time,
       received_at AS extracted_at
FROM (
    SELECT *, unnest(elements) AS element, generate_subscripts(elements, 1) AS pos
    FROM (
        SELECT response_id, module, received_at, try(json_extract(body, '$.data[*]')) AS elements
        FROM api_pages
        WHERE http_status = 200 AND try(json_type(body)) = 'OBJECT'
        QUALIFY row_number() OVER (PARTITION BY pull_id, page_token ORDER BY response_id DESC) = 1
    )
)
WHERE json_type(element) = 'OBJECT' AND (element ->> 'id') IS NOT NULL
