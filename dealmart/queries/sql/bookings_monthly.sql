SELECT closing_month, fiscal_year, pipeline,
       count(*) AS deals_won, round(sum(rupees), 2)::DOUBLE AS revenue_inr
FROM booked_deals
GROUP BY ALL
