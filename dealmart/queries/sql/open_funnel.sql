SELECT pipeline, stage, stage_order, count(*) AS deal_count,
       round(sum(rupees), 2)::DOUBLE AS value_inr, round(sum(weighted), 2)::DOUBLE AS weighted_inr
FROM valued_deals
WHERE is_open = 1
GROUP BY ALL
