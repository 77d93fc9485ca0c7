SELECT pipeline,
       CASE WHEN amount_inr >= 1e7 THEN 'from_1_crore'
            WHEN amount_inr >= 1e6 THEN '10_lakh_to_1_crore'
            WHEN amount_inr >= 1e5 THEN '1_to_10_lakh'
            WHEN amount_inr < 1e5 THEN 'under_1_lakh'
            ELSE 'unpriced'
       END AS band,
       count(*) AS deals_won, round(sum(rupees), 2)::DOUBLE AS revenue_inr
FROM valued_deals
WHERE is_won = 1
GROUP BY ALL
