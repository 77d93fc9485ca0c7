-- Deals with their values as decimals, so that sums are exact.
SELECT *,
       amount_inr::DECIMAL(38, 7) AS rupees,
       (amount_inr * coalesce(probability, 0) / 100)::DECIMAL(38, 7) AS weighted
FROM typed_deals
