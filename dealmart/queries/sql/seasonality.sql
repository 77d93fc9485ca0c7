SELECT month(closing_date)::INT AS month, count(*) AS deals_won,
       round(sum(rupees), 2)::DOUBLE AS revenue_inr,
       100 * revenue_inr / nullif(sum(round(sum(rupees), 2)) OVER (), 0)::DOUBLE AS share_pct
FROM booked_deals
GROUP BY 1
