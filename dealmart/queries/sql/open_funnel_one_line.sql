SELECT stage, stage_order, deal_count,
       round(value_inr::DECIMAL(30, 2) * 0.0000001, 2)::DOUBLE AS value_cr, weighted_inr
FROM open_funnel
WHERE pipeline = 'Platform'
