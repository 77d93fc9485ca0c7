SELECT account_id, count(DISTINCT fiscal_year) AS fiscal_years, count(*) AS deals_won,
       round(sum(rupees), 2)::DOUBLE AS revenue_inr
FROM booked_deals
WHERE account_id IS NOT NULL
GROUP BY account_id
HAVING count(DISTINCT fiscal_year) >= 3
