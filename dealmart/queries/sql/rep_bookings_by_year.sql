SELECT owner_name, fiscal_year, sum(is_won)::BIGINT AS deals_won,
       round(sum(rupees) FILTER (is_won = 1), 2)::DOUBLE AS revenue_inr
FROM valued_deals
WHERE owner_name IS NOT NULL AND closing_date IS NOT NULL
GROUP BY ALL
