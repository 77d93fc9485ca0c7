SELECT closing_month, fiscal_year, sum(deals_won)::BIGINT AS deals_won,
       sum(revenue_inr::DECIMAL(38, 2))::DOUBLE AS revenue_inr
FROM bookings_monthly
GROUP BY ALL
