SELECT history_rows, count(*) AS deals
FROM (
    SELECT (SELECT count(*) FROM typed_deal_history h WHERE h.deal_id = d.id) AS history_rows
    FROM typed_deals d
)
GROUP BY ALL
