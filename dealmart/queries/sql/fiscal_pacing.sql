SELECT fiscal_year, closing_month, month(closing_date - INTERVAL 3 MONTH)::INT AS fiscal_month,
       round(sum(rupees), 2)::DOUBLE AS revenue_inr,
       (sum(count(*)) OVER so_far)::BIGINT AS deals_to_date,
       round(sum(sum(rupees)) OVER so_far, 2)::DOUBLE AS revenue_to_date_inr
FROM booked_deals
GROUP BY 1, 2, 3
WINDOW so_far AS (PARTITION BY fiscal_year ORDER BY closing_month)
