SELECT owner_name, fiscal_year,
       (rank() OVER (PARTITION BY owner_name, fiscal_year ORDER BY amount_inr DESC))::INT AS place,
       id AS deal_id, amount_inr
FROM booked_deals
WHERE owner_name IS NOT NULL AND amount_inr IS NOT NULL
QUALIFY place <= 3
