SELECT run_id, page_no, pos, id AS deal_id,
       lag(texts['Stage']) OVER arrivals AS from_stage, texts['Stage'] AS to_stage
FROM record_versions LEFT JOIN payload_fields USING (payload)
WHERE module = 'Deals'
WINDOW arrivals AS (PARTITION BY id ORDER BY run_id NULLS FIRST, page_no, pos)
QUALIFY row_number() OVER arrivals > 1 AND from_stage IS DISTINCT FROM to_stage
