SELECT dimension, segment, count(*) AS closed, sum(is_won)::BIGINT AS won,
       avg(sales_cycle_days) FILTER (is_won = 1) AS mean_days_to_win,
       avg(is_won) AS win_rate,
       (win_rate + 1.9208 / closed - 1.96 * sqrt(var_pop(is_won) / closed + 0.9604 / closed ** 2))
           / (1 + 3.8416 / closed) AS win_rate_low,
       (win_rate + 1.9208 / closed + 1.96 * sqrt(var_pop(is_won) / closed + 0.9604 / closed ** 2))
           / (1 + 3.8416 / closed) AS win_rate_high
FROM (
    SELECT is_won, sales_cycle_days,
           unnest(['pipeline', 'lead_source', 'opportunity_type', 'trial_status']) AS dimension,
           unnest([pipeline, lead_source, opportunity_type, trial_status]) AS segment
    FROM typed_deals
    WHERE is_open = 0
)
GROUP BY 1, 2
