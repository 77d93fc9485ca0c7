SELECT owner_name,
       sum(is_won)::BIGINT AS deals_won,
       round(sum(rupees) FILTER (is_won = 1), 2)::DOUBLE AS revenue_inr,
       sum(is_open)::BIGINT AS deals_open,
       round(sum(rupees) FILTER (is_open = 1), 2)::DOUBLE AS pipeline_inr
FROM valued_deals
WHERE owner_name IS NOT NULL
GROUP BY ALL
