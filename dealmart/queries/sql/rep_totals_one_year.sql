SELECT owner_name,
       sum(is_won)::BIGINT AS deals_won,
       round(sum(rupees) FILTER (is_won = 1), 2)::DOUBLE AS revenue_inr,
       sum(is_open)::BIGINT AS deals_open,
       round(sum(rupees) FILTER (is_open = 1), 2)::DOUBLE AS pipeline_inr,
       round(sum(rupees) FILTER (is_won = 1) * 0.0000001, 2)::DOUBLE AS revenue_cr
FROM valued_deals
WHERE owner_name IS NOT NULL AND closing_date BETWEEN '2025-04-01' AND '2026-03-31'
GROUP BY ALL
