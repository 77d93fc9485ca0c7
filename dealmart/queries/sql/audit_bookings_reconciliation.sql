SELECT 'all_won' AS bucket, count(*) AS deals, round(sum(rupees), 2)::DOUBLE AS value_inr
FROM valued_deals WHERE is_won = 1
UNION ALL
SELECT 'won_undated', count(*), round(sum(rupees), 2)::DOUBLE
FROM valued_deals WHERE is_won = 1 AND closing_date IS NULL
UNION ALL
SELECT 'won_in_bookings', count(*), round(sum(rupees), 2)::DOUBLE FROM booked_deals
