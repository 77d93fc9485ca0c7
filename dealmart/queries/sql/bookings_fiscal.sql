SELECT fiscal_year, count(*) AS deals_won, round(sum(rupees), 2)::DOUBLE AS revenue_inr,
       round(avg(rupees)::DECIMAL(38, 7), 2)::DOUBLE AS avg_deal_inr
FROM booked_deals
GROUP BY ALL
