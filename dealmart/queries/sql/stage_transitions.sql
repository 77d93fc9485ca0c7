SELECT pipeline, from_stage, to_stage, count(*) AS moves, count(DISTINCT deal_id) AS deals,
       sum(seconds)::DOUBLE / count(*) / 86400 AS mean_days
FROM (
    SELECT d.pipeline, h.deal_id,
           lag(h.stage_raw) OVER steps AS from_stage, h.stage_raw AS to_stage,
           date_diff('second', lag(changed_at) OVER steps, changed_at) AS seconds
    FROM typed_deal_history h JOIN typed_deals d ON d.id = h.deal_id
    WHERE changed_at IS NOT NULL
    WINDOW steps AS (PARTITION BY h.deal_id ORDER BY changed_at, h.id)
)
WHERE seconds IS NOT NULL
GROUP BY ALL
