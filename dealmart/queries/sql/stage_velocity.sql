SELECT stage_raw, count(*) AS transitions, count(stage_duration_days) AS timed,
       avg(stage_duration_days) AS mean_days, median(stage_duration_days) AS median_days
FROM (SELECT * FROM typed_deal_history QUALIFY count(deal_id) OVER (PARTITION BY deal_id) >= 2)
GROUP BY ALL
