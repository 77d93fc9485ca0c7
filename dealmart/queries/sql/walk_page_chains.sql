WITH RECURSIVE answers AS (
    SELECT pull_id, page_token,
           CASE WHEN http_status = 200
                THEN coalesce(try(json_array_length(body, '$.data')), 0) ELSE 0
           END::BIGINT AS size,
           CASE WHEN size > 0 AND try(body ->> '$.info.more_records') = 'true'
                THEN nullif(try(body ->> '$.info.next_page_token'), '')
           END AS next_token
    FROM api_pages
    WHERE http_status IN (204, 304) OR (http_status = 200 AND try(json_type(body)) = 'OBJECT')
    QUALIFY row_number() OVER (PARTITION BY pull_id, page_token ORDER BY response_id DESC) = 1
), walk (pull_id, token, visited) AS (
    SELECT DISTINCT pull_id, NULL::TEXT, []::TEXT[] FROM api_pages
    UNION ALL
    SELECT w.pull_id, a.next_token, list_append(w.visited, a.next_token)
    FROM walk w JOIN answers a ON a.pull_id = w.pull_id AND a.page_token IS NOT DISTINCT FROM w.token
    WHERE a.next_token IS NOT NULL AND NOT list_contains(w.visited, a.next_token)
)
SELECT w.pull_id,
       last(CASE WHEN size IS NULL THEN 'broken' WHEN next_token IS NULL THEN 'complete'
                 ELSE 'loop' END ORDER BY len(visited)) AS outcome,
       count(*) FILTER (size > 0) AS pages,
       coalesce(sum(size), 0)::BIGINT AS records,
       last(token ORDER BY len(visited)) AS last_token
FROM walk w
LEFT JOIN answers a ON a.pull_id = w.pull_id AND a.page_token IS NOT DISTINCT FROM w.token
GROUP BY w.pull_id
