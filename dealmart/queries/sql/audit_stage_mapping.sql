SELECT stage_raw, stage, stage_order, count(*) AS deals FROM typed_deals GROUP BY ALL
