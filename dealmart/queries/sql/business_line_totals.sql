SELECT pipeline, count(*) AS deals, sum(is_won)::BIGINT AS won, sum(is_open)::BIGINT AS open_deals,
       round(sum(rupees) FILTER (is_won = 1), 2)::DOUBLE AS won_inr,
       round(sum(rupees) FILTER (is_open = 1), 2)::DOUBLE AS open_inr
FROM valued_deals
WHERE pipeline IS NOT NULL
GROUP BY ALL
